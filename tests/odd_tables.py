"""Small edge-case versions of all tables: nulls, ties, duplicates and a hot key with 1/3 of rows.

All data is synthetic, including the deliberately malformed CSV fields and request payloads.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import HEADER, make_csv_line, loan

GRADES = ["A", "A", "A", "B", "C", "b", "C ", "", "É", "😀", "～", None]
HOMES = ["RENT", "RENT", "OWN", "rent", "", "A=B", None]
TERMS = [" 36 months", " 36 months", " 60 months", "36 months", None]
STATUSES = [
    "Current",
    "Fully Paid",
    "Charged Off",
    "Default",
    "Default ",
    "Late (16-30 days)",
    None,
]
AMOUNTS = [10000.0, 10000.0, 10000.0, 2500.0, 7325.5, 35000.0, 0.0, -500.0, 4e9, None]
RATES = [5.5, 13.25, 13.25, 21.0, 0.0, -1.0, None]
DATES = [
    date(2021, 3, 1),
    date(2021, 3, 15),
    date(2020, 3, 1),
    date(2020, 4, 30),
    date(2023, 1, 1),
    None,
]
PROBABILITIES = [
    0.0,
    0.19995,
    0.2,
    0.20004,
    0.2001,
    0.5,
    0.5,
    0.5,
    0.50005,
    0.5001,
    0.98,
    1.0,
]

# 02:30 on this date does not exist in America/New_York because of the DST transition.
CLOCK_GAP = datetime(2024, 3, 10, 2, 30)
TIMESTAMPS = [
    CLOCK_GAP + timedelta(days=days, seconds=seconds)
    for days in (-60, 0, 1, 95)
    for seconds in (0, 0.6, 1799.9, 1800, 7200)
]


def build_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "loans": _make_loans(rng),
        "loan_changes": _make_changes(rng),
        "raw_loans": _make_raw_loans(rng),
        **_make_uploads(),
        "applications": _make_applications(rng),
        "past_scores": _make_past_scores(rng),
        "run_logs": _run_log_entries(rng),
        "selections": [
            (1, None, None),
            (2, ["A", "A", None, "b", ""], None),
            (3, [], None),
            (4, ["A"], []),
            (5, [None], None),
            (6, None, ["Default", "Default", None, "unknown"]),
            (7, ["C", "É"], ["Current", "Charged Off"]),
        ],
    }


def _make_loan(rng: random.Random, loan_id: int) -> dict:
    return loan(
        loan_id,
        loan_amnt=rng.choice(AMOUNTS),
        term=rng.choice(TERMS),
        int_rate=rng.choice(RATES),
        grade=rng.choice(GRADES),
        emp_length=rng.choice(["2 years", None]),
        home_ownership=rng.choice(HOMES),
        annual_inc=rng.choice([None, 0.0, *map(float, range(20000, 90000, 5000))]),
        issue_d=rng.choice(DATES),
        loan_status=rng.choice(STATUSES),
    )


def _make_loans(rng: random.Random) -> list[dict]:
    random_loans = [_make_loan(rng, loan_id) for loan_id in range(-3, 200)]
    identical_loans = [loan(loan_id) for loan_id in range(1000, 1100)]
    id_only_loans = [{"id": 2**62}, {"id": 2**62 + 1}]
    return [
        *random_loans,
        *identical_loans,
        *id_only_loans,
        loan(900, grade="Z", loan_amnt=None),
    ]


def _make_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in range(1, 240):
        loan_id = 1 if change_id % 3 == 0 else rng.randrange(170, 215)
        is_deleted = rng.random() < 0.2
        loan_fields = (
            {"id": loan_id}
            if is_deleted and change_id % 2
            else _make_loan(rng, loan_id)
        )
        if change_id % 40 == 0:
            loan_fields |= {"grade": f"N{change_id % 7}", "loan_status": "Written Down"}
        metadata = {
            "change_id": change_id,
            "changed_at": rng.choice(TIMESTAMPS),
            "is_deleted": is_deleted,
        }
        changes.append(metadata | loan_fields)
    return changes + changes[::9]


def _make_raw_loans(rng: random.Random) -> list[dict]:
    numeric_strings = [
        "10000",
        " 1e4 ",
        "+7500",
        "9000.",
        ".99",
        "-5",
        "0",
        "012000",
        "NA",
        "",
        None,
    ]
    texts = [" padded ", 'say "hi", twice', "back\\slash\\", "two\nlines", "教師🙂"]
    texts += ["null", "#1", None]
    rows = [
        {
            "row_id": 3 * i,
            "file_id": 1 if i % 3 == 0 else i % 7,
            "loan_amnt": rng.choice(numeric_strings),
            "term": rng.choice(TERMS),
            "int_rate": rng.choice(["13.5%", "13.5 %", "7", "0", "0%", "N/A"]),
            "installment": rng.choice(
                [*numeric_strings, "1.00000000005", "-1.00000000005"]
            ),
            "grade": rng.choice(GRADES),
            "emp_title": rng.choice(texts),
            "emp_length": rng.choice(texts),
            "home_ownership": rng.choice(HOMES),
            "annual_inc": rng.choice(numeric_strings),
            "issue_d": rng.choice(["2021-03-15", "Mar-2021", "2020-02-29", "nan"]),
            "loan_status": rng.choice(STATUSES),
            "description": rng.choice([*texts, "long " * 8000]),
        }
        for i in range(1, 150)
    ]
    return [
        *rows,
        {"row_id": 1, "file_id": 1, "loan_ref": "Total amount funded: 5"},
        {
            "row_id": 4,
            "file_id": 2,
            "loan_amnt": "12d",
            "int_rate": "%",
            "annual_inc": "  ",
        },
        {"row_id": 7, "file_id": 3, "issue_d": "2021-02-30"},
        {"row_id": 10, "file_id": 4, "installment": "1e28"},
        {"row_id": 13, "file_id": 5, "loan_amnt": "1e999", "issue_d": "mar-2021"},
    ]


def _make_uploads() -> dict[str, list]:
    lines = [
        make_csv_line(),
        make_csv_line(),
        make_csv_line(int_rate="0", installment="NA", emp_length='"a ""b"", c\nd"'),
        make_csv_line(int_rate="0%", grade='""', home_ownership="back\\")
        + ",surplus,cells",
        make_csv_line(loan_status='"N/A"'),
        "5000, 36 months",
        ",,,",
        "",
        "   ",
        None,
    ]
    files = [
        (HEADER, lines * 6),
        (" " + HEADER.replace("_", " ").title().replace(",", "\t,"), lines),
        (f'{HEADER},"Job,  Title",,""', lines),
        (f"{HEADER},Grade", lines),
        (HEADER.replace("grade", "rating").replace("term", "NA"), lines),
        (HEADER.replace(",", ";"), lines),
        (HEADER, [make_csv_line(), make_csv_line(int_rate="tbd")]),
        (
            HEADER,
            [make_csv_line(installment="$5"), make_csv_line(loan_amnt='"12,500"')],
        ),
        (HEADER, [make_csv_line(issue_d="soon")]),
        (HEADER, []),
        (None, lines),
        ("  ", lines),
    ]
    records = [
        (file_id, line)
        for file_id, (_, file_lines) in enumerate(files, 1)
        for line in file_lines
    ]
    records.append((99, make_csv_line()))
    random.Random(3).shuffle(records)
    return {
        "uploads": [
            (file_id, CLOCK_GAP, "new.csv", header)
            for file_id, (header, _) in enumerate(files, 1)
        ],
        "upload_lines": [(2 * i, *record) for i, record in enumerate(records)],
    }


def _make_features(rng: random.Random) -> dict:
    return {
        "loan_amnt": rng.choice(AMOUNTS[:-1]),
        "int_rate": rng.choice(RATES[:-1]),
        "installment": rng.choice([100.0, 320.0]),
        "annual_inc": float(rng.randrange(10000, 100000, 2500)),
        "grade": rng.choice([*GRADES[:-1], "H"]),
        "home_ownership": rng.choice([*HOMES[:-1], "BOAT"]),
        "term": rng.choice(TERMS[:-1]),
    }


def _make_applications(rng: random.Random) -> list[tuple]:
    overrides = [
        {},
        {},
        {},
        {"loan_amnt": " 1e4 "},
        {"int_rate": "9%"},
        {"grade": 5, "term": None},
    ]
    payloads = [
        json.dumps(_make_features(rng) | rng.choice(overrides)) for _ in range(90)
    ]
    payloads += [
        None,
        "",
        "null",
        "{}",
        f"[{payloads[0]}]",
        payloads[0][:-9],
        payloads[0] + " x",
    ]
    requests = [
        (request_id, rng.choice(TIMESTAMPS), rng.choice([1, 1, 2, 3, None]), payload)
        for request_id, payload in enumerate(payloads)
    ]
    return requests + requests[::8] + requests[:1] * 45


def _make_past_scores(rng: random.Random) -> list[dict]:
    scores = [
        {
            "score_id": score_id,
            "scored_on": date(2023, rng.choice([1, 2, 2, 5]), 1),
            **_make_features(rng),
            "default_probability": rng.choice(
                [*PROBABILITIES, rng.random(), rng.random()]
            ),
            "loan_status": rng.choice(STATUSES),
        }
        for score_id in rng.sample(range(1, 5000), 333)
    ]
    return [*scores, scores[0] | {"score_id": 0, "scored_on": date(2023, 9, 1)}]


def _run_log_entries(rng: random.Random) -> list[tuple]:
    jobs = ["ingest", "ingest", "ingest", "Ingest", "warehouse", "score", None]
    statuses = ["STARTED", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "success", None]
    entries = [
        (
            log_id,
            rng.choice(jobs),
            rng.choice(statuses),
            rng.choice([*TIMESTAMPS, None]),
            "two\nlines",
        )
        for log_id in rng.sample(range(10, 900), 150)
    ]
    return [
        *entries,
        (1, "train", "FAILED", CLOCK_GAP, None),
        (2, "check", "SUCCESS", None, None),
    ]
