"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import queries
from loanrisk.llm.personal_data import (
    KINDS,
    find_personal_data,
    redact_personal_data,
    find_spans_in_line,
    find_spans_in_texts,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = st.sampled_from(
    [
        *"@.-+ ()_\n019aé😀",
        "a@b.c",
        "1.2.3",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
        "555",
    ]
)
OBFUSCATED_FRAGMENTS = st.sampled_from(
    [
        " at ",
        " dot ",
        "[at]",
        "(.)",
        "one ",
        "Two",
        "fünf",
        "plus ",
        "＠",
        "４",
        "\u200b",
        "ª",
        "²",
    ]
    + [
        "&commat;",
        "&#46;",
        "%40",
        " AT ",
        "_dot_",
        " arroba ",
        "double ",
        "oh",
        " dash ",
        "x.yz",
    ]
)


def is_luhn_valid(digits: str) -> bool:
    doubled = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    def get_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(get_digits(m)) <= 19 and is_luhn_valid(get_digits(m)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(text: str) -> list:
    return find_spans_in_texts(pa.array(["before\n", text]))[1]


@given(st.lists(FRAGMENTS | OBFUSCATED_FRAGMENTS, max_size=30).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_plain_spans_match_reference_and_no_line_is_skipped(text):
    assert [
        span[:3] for span in detect_spans(text) if not span.disguised
    ] == reference_pii_spans(text)
    line = text.replace("\n", "")
    assert sorted(detect_spans(line)) == sorted(find_spans_in_line(line))


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)mail.example(.)org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo @ example.org"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jо@еxаmple.org"),
        ("email", "jo\u200b@\u200bexample.org"),
        ("email", "jo&#64;example&period;org"),
        ("email", "&#x6a;o%40example.org"),
        ("email", "jo AT example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo arroba example punto org"),
        ("email", "jo (arobase) example (point) org"),
        ("email", "j o @ e x a m p l e . o r g"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot four four"),
        ("ip", "①⑨②.0.2.⑳"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１–１１１１–１１１１–１１１１"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one five five five zero one zero nine nine nine nine"),
        ("phone", "+49 (drei null) FÜNF fünf fünf-0199"),
        ("phone", "plus one triple five dash oh one oh dash double nine double nine"),
    ],
)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, written):
    text = f"ﬁrst 😀 line\n… a\u200bb (at) so: {written}, and ﬁnally"
    actual = [
        (s.kind, text[s.start : s.end]) for s in detect_spans(text) if s.disguised
    ]
    assert actual == [(kind, written)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. One or two of the nine are at example.org now.",
        "Un, deux, trois: a polka dot dress at 5.30 for 3 @ 4.50 each.",
        "Это обычный текст. Ο κόσμος. version 1.2.3 and 300.1.1.1",
        "We look at the dot com years, at some point in created_at_utc.value or LOOK AT THIS.TXT",
        "null " * 16,
        "7" * 200_000 + " " + "a" * 200_000 + "@" + " at x" * 20_000,
    ],
    ids=["at", "dot", "scripts", "phrases", "nulls", "long runs"],
)
def test_ordinary_text_has_no_spans(text):
    assert detect_spans(text) == []


def test_french_article_after_phone_number_is_not_parsed_as_digit():
    assert detect_spans("Au +1 555 010 9999 un ami répond.") == [
        ("phone", 3, 18, False)
    ]


def test_redaction_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["é jo dot doe@example.org\n10.0.0.1 or +1 (555) 010-9999."] * 2,
    ]
    docs = support.with_clashing_columns(
        make_documents(spark, texts, [None] * len(texts)), "spans"
    )
    expected = [*EDGE_CASE_TEXTS, *["é [EMAIL]\n[IP] or [PHONE]."] * 2]
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(collect_rows(redacted, "text"), [(text,) for text in expected])
    annotated = find_personal_data(docs)
    assert sorted(len(row.spans) for row in annotated.collect()) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [4, 4]
    support.assert_keeps_clashing_columns(annotated)
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_query_matches_reference_spans(spark, medium_dir):
    expected = []
    for doc in support.read_sample_rows(medium_dir):
        spans = reference_pii_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized, 0))
    assert_same_rows(queries.personal_data_spans(spark, medium_dir), expected)
