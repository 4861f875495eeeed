"""End-to-end tests for the daily refresh, from CSV ingestion to scoring."""

import pytest

from loanrisk import schema
from loanrisk.ml.forest import ForestSettings
from loanrisk.plans import refresh
from loanrisk.plans.refresh import DailyRefresh
from loanrisk.queries.folder import create_scratch_database
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import read_table, replace_table
from tests.support import (
    HEADER,
    Stopped,
    make_csv_line,
    frame,
    loan,
    collect_rows,
    stop,
    write_csv,
)

SMALL_FOREST = ForestSettings(trees=3, max_depth=2)
CSV_LINES = [
    make_csv_line(int_rate=rate, loan_status="Default" if rate > 15 else "Current")
    for rate in range(1, 22)
]


def summary(outcomes):
    return [(outcome.status, outcome.row_count) for outcome in outcomes.values()]


def test_interrupted_refresh_resumes_at_first_incomplete_step(
    spark, tmp_path, monkeypatch
):
    source = write_csv(
        tmp_path / "in", a=[HEADER, *CSV_LINES, make_csv_line(grade="NA")]
    )
    job = DailyRefresh(spark, source, f"{tmp_path}/out", SMALL_FOREST)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "train_model", stop)
        job.run("monday")

    expected = [("SUCCESS", count) for count in (22, 22, 16, 21, 0)]
    assert summary(job.run("monday")) == expected
    assert summary(job.run("monday")) == expected
    finished_steps = job.log.read().where("status <> 'STARTED'").orderBy("id")
    assert collect_rows(finished_steps, "job_name", "status") == [
        ("ingest", "SUCCESS"),
        ("warehouse", "SUCCESS"),
        ("train", "FAILED"),
        ("train", "SUCCESS"),
        ("score", "SUCCESS"),
        ("check", "SUCCESS"),
    ]


def test_refresh_without_complete_loans_fails_only_check_step(spark, tmp_path):
    source = write_csv(tmp_path / "in", a=[HEADER, make_csv_line(grade="NA")])
    outcomes = DailyRefresh(spark, source, f"{tmp_path}/out").run("monday")
    assert summary(outcomes) == [
        *[("SUCCESS", count) for count in (1, 1, 0, 0)],
        ("FAILED", 0),
    ]


@pytest.fixture
def keyless(spark):
    statuses = ["Current"] * 7 + ["Default"] * 3
    loans = [
        loan(0, int_rate=n + 1.0, loan_status=status)
        for n, status in enumerate(statuses)
    ]
    return frame(spark, [*loans, {}] * 2, schema.LOANS).select(*schema.REQUIRED_COLUMNS)


def test_catalog_table_surrogate_keys_are_independent_of_partitioning(spark, keyless):
    table = f"{create_scratch_database(spark)}.fact_loans"
    results = []
    for df in (keyless, keyless.repartition(3, "int_rate")):
        replace_table(df, table)
        results.append(
            collect_rows(read_loans(spark, table).orderBy("id"), "id", "int_rate")
        )
    assert results[0] == results[1] and [id for id, _ in results[0]] == list(
        range(1, 23)
    )
