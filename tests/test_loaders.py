"""Tests for the four loaders on directories of CSV files. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from loanrisk.plans import staged
from loanrisk.plans.ingest import load_exports, load_uploads
from loanrisk.plans.staged import LENIENT_RULES, STRICT_RULES, run_staged_load
from loanrisk.sources.csv_files import MissingColumnsError
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import find_table, read_table
from loanrisk.sources.versions import get_current_folder
from tests.support import (
    HEADER,
    Stopped,
    make_csv_line,
    collect_rows,
    stop,
    collect_column_values,
    write_csv,
)

SPACED_HEADER = HEADER.replace("_", " ").title()


def test_bulk_load_keeps_all_rows_from_valid_files(spark, tmp_path):
    source = write_csv(
        tmp_path / "in",
        a=[
            HEADER,
            make_csv_line(),
            ",,,",
            make_csv_line(loan_amnt="-5", issue_d="soon"),
        ],
        b=[HEADER, make_csv_line(), make_csv_line(annual_inc="12d")],
        c=[SPACED_HEADER, make_csv_line(int_rate="0")],
    )
    table = f"{tmp_path}/fact_loans"
    for _ in range(2):
        report = load_exports(spark, source, table)
    assert (report.rows_read, report.rows_loaded, report.files_refused) == (6, 4, 1)
    assert collect_rows(report.refused) == [
        (2, "unreadable annual_inc in row 5", "b.csv")
    ]
    loans = read_loans(spark, table).orderBy("id")
    assert collect_rows(loans, "id", "loan_amnt", "int_rate", "term") == [
        (1, 10000, 13.5, " 36 months"),
        (2, None, None, None),
        (3, -5, 13.5, " 36 months"),
        (6, 10000, 0, " 36 months"),
    ]


def test_bulk_load_respects_max_rows(spark, tmp_path):
    lines = [HEADER, make_csv_line(), make_csv_line(), make_csv_line(int_rate="tbd")]
    report = load_exports(
        spark, write_csv(tmp_path / "in", a=lines), f"{tmp_path}/t", max_rows=2
    )
    assert (report.rows_read, report.rows_loaded, report.files_refused) == (2, 2, 0)


def test_bulk_load_fails_on_missing_column_before_writing(spark, tmp_path):
    source = write_csv(
        tmp_path / "in", a=[HEADER.replace("grade", "rating"), make_csv_line()]
    )
    with pytest.raises(MissingColumnsError, match="grade"):
        load_exports(spark, source, f"{tmp_path}/t")
    assert find_table(spark, f"{tmp_path}/t") is None


def test_uploads_coerce_numbers_and_drop_incomplete_loans(spark, tmp_path):
    source = write_csv(
        tmp_path / "in",
        a=[
            SPACED_HEADER,
            make_csv_line(installment="$5"),
            make_csv_line(loan_amnt="abc"),
        ],
        b=[
            "loan_amnt,term,int_rate,installment,emp_length,annual_inc,loan_status",
            "1",
        ],
        c=[HEADER, make_csv_line(), make_csv_line(int_rate="tbd")],
        d=[f"{HEADER}, GRADE", make_csv_line()],
    )
    report = load_uploads(spark, source, f"{tmp_path}/t")
    assert (report.rows_read, report.rows_loaded, report.files_refused) == (6, 1, 3)
    assert sorted(
        collect_rows(report.refused, "file_name", "verdict", "missing_columns")
    ) == [
        ("b.csv", "missing_columns", ["grade", "home_ownership"]),
        ("c.csv", "bad_rate", []),
        ("d.csv", "repeated_column", []),
    ]
    loaded_df = read_table(spark, f"{tmp_path}/t")
    assert collect_rows(loaded_df, "loan_amnt", "installment") == [(10000, None)]


def test_table_is_preserved_when_all_uploads_are_rejected(spark, tmp_path):
    table = f"{tmp_path}/t"
    load_uploads(
        spark, write_csv(tmp_path / "good", a=[HEADER, make_csv_line()]), table
    )
    report = load_uploads(spark, write_csv(tmp_path / "bad", a=["x,y", "1,2"]), table)
    assert (report.rows_loaded, report.files_refused) == (0, 1)
    assert read_table(spark, table).count() == 1


def test_strict_staged_load_casts_accepted_rows_and_assigns_ids(spark, tmp_path):
    source = write_csv(
        tmp_path / "in",
        a=[HEADER.upper(), make_csv_line(int_rate="0")],
        b=[HEADER, make_csv_line(issue_d="2021-02-30")],
        c=[f"{HEADER},extra", make_csv_line(issue_d="2015-12-03")],
    )
    report = run_staged_load(
        spark, source, f"{tmp_path}/stage", f"{tmp_path}/t", STRICT_RULES
    )
    assert (report.extract["rows"], report.extract["columns"]) == (3, 11)
    assert report.transform == {"rows": 3, "columns": 11}
    assert report.load == {"rows": 2, "files_refused": 1}
    assert collect_column_values(report.refused, "file_name") == ["b.csv"]
    assert sorted(
        collect_rows(read_table(spark, f"{tmp_path}/t"), "id", "int_rate", "issue_d")
    ) == [
        (1, Decimal(0), date(2021, 3, 1)),
        (2, Decimal("13.5"), date(2015, 12, 3)),
    ]
    assert dict(read_loans(spark, f"{tmp_path}/t").dtypes)["int_rate"] == "double"


def test_only_lenient_load_accepts_spaced_headers_and_missing_columns(spark, tmp_path):
    source = write_csv(
        tmp_path / "in", a=["Loan Amnt,Int Rate", "1,0", "2,0%", "3,0.0 "]
    )
    with pytest.raises(MissingColumnsError, match="loan_amnt, term, int_rate"):
        run_staged_load(
            spark, source, f"{tmp_path}/strict", f"{tmp_path}/t", STRICT_RULES
        )
    run_staged_load(
        spark, source, f"{tmp_path}/lenient", f"{tmp_path}/t", LENIENT_RULES
    )
    loaded_rows = collect_rows(
        read_table(spark, f"{tmp_path}/t").orderBy("id"), "int_rate", "grade"
    )
    assert loaded_rows == [(None, None), (0, None), (None, None)]


def test_staged_load_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    source = write_csv(tmp_path / "in", a=[HEADER, make_csv_line()])
    output_paths = f"{tmp_path}/stage", f"{tmp_path}/t"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(staged, "replace_table", stop)
        run_staged_load(spark, source, *output_paths)
    assert find_table(spark, f"{tmp_path}/t") is None
    monkeypatch.setattr(staged, "open_csv", stop)
    assert run_staged_load(spark, source, *output_paths).load["rows"] == 1


def test_unclosed_quote_in_ignored_column_does_not_drop_rows(spark, tmp_path):
    lines = [
        f"{make_csv_line()},{note}"
        for note in ["fine", '"unclosed', *['"a, b"', "c"] * 49]
    ]
    source = write_csv(tmp_path / "in", a=[f'{HEADER},"the\nnote"', *lines])
    table = f"{tmp_path}/t"
    assert (
        load_exports(spark, source, table).rows_loaded
        == read_table(spark, table).count()
        == 100
    )
    assert load_uploads(spark, source, table).rows_loaded == 100
    assert (
        run_staged_load(spark, source, f"{tmp_path}/stage", table).load["rows"] == 100
    )
    extracted_df = spark.read.parquet(
        get_current_folder(spark, f"{tmp_path}/stage/extract") + "/records"
    )
    assert collect_column_values(extracted_df, "line", "row_id") == lines


def test_empty_upload_is_rejected_with_file_name(spark, tmp_path):
    source = write_csv(tmp_path / "in", a=[HEADER, make_csv_line()], nothing=[])
    (rejected,) = load_uploads(spark, source, f"{tmp_path}/t").refused.collect()
    assert (rejected.file_name, len(rejected.missing_columns)) == ("nothing.csv", 9)
