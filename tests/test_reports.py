"""Tests for dashboards, marts and data quality checks against hand-computed results."""

import pytest

from loanrisk import schema
from loanrisk.operators.distributions import amount_box_stats
from loanrisk.operators.evaluation import classification_report, roc_auc
from loanrisk.plans.checks import run_checks
from loanrisk.plans.dashboards import (
    publish_dashboard,
    open_portfolio_dashboard,
    open_score_dashboard,
)
from loanrisk.queries import portfolio, scores
from loanrisk.queries.folder import get_table_path
from loanrisk.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    loan,
    collect_rows,
    collect_column_values,
    write_parquet,
)

COLUMNS = (
    "loan_amnt",
    "int_rate",
    "grade",
    "home_ownership",
    "annual_inc",
    "loan_status",
)
PORTFOLIO = [
    (10000.0, 10.0, "A", "RENT", 50000.0, "Fully Paid"),
    (20000.0, 12.0, "A", "RENT", 70000.0, "Charged Off"),
    (None, 14.0, "A", "RENT", 30000.0, "Default"),
    (5000.0, 16.0, "B", None, 40000.0, "Late (16-30 days)"),
    (15000.0, 18.0, "B", "OWN", None, "In Grace Period"),
    (8000.0, 20.0, "B", "OWN", 60000.0, None),
    (12000.0, None, None, "MORTGAGE", 80000.0, "Late (31-120 days)"),
    (0.0, 0.0, "C", "MORTGAGE", 20000.0, "Fully Paid"),
]


@pytest.fixture(scope="module")
def loan_table(spark, tmp_path_factory):
    loans = [
        loan(loan_id, **dict(zip(COLUMNS, values)))
        for loan_id, values in enumerate(PORTFOLIO, 1)
    ]
    return write_parquet(
        tmp_path_factory.mktemp("reports") / "loans.parquet", loans, schema.LOANS
    )


def test_dashboard_excludes_null_grade_or_status_and_counts_non_null_amounts(
    spark, loan_table
):
    dashboard = open_portfolio_dashboard(spark, loan_table)
    parts = dashboard.parts()
    assert dashboard.notice() is None
    assert collect_column_values(parts["preview"], "id") == [1, 2, 3, 4, 5, 8]
    totals_df = parts["panels"].where("panel = 'total'")
    assert collect_rows(totals_df, "loan_count", "total_exposure", "risk_rate") == [
        (6, 50000, 50)
    ]
    assert collect_rows(
        parts["top_segments"], "grade", "home_ownership", "loan_count", "risk_rate"
    ) == [
        ("A", "RENT", 2, 100),
        ("B", "OWN", 1, 0),
        ("C", "MORTGAGE", 1, 0),
    ]
    assert collect_column_values(parts["box_stats"], "median", "grade") == [
        15000,
        10000,
        0,
    ]


def test_filters_apply_to_panels_but_not_filter_options(spark, loan_table):
    dashboard = open_portfolio_dashboard(
        spark, loan_table, ["A", "B"], ["Default", "In Grace Period"]
    )
    assert collect_column_values(dashboard.preview(), "id") == [3, 5]
    assert dashboard.filter_options().count() == 9
    empty_selection_df = open_portfolio_dashboard(spark, loan_table, grades=[]).panels()
    assert collect_rows(empty_selection_df) == [
        ("total", None, None, None, 0, 0, None, None, 0, 0)
    ]


def test_dashboards_show_notice_for_empty_or_missing_tables(spark, empty_dir, tmp_path):
    for data_dir in (empty_dir, str(tmp_path)):
        assert (
            open_portfolio_dashboard(spark, get_table_path(data_dir, "loans")).notice()
            == "no loan data"
        )
        dashboard = open_score_dashboard(spark, get_table_path(data_dir, "past_scores"))
        assert dashboard.notice() == "no scores"
        assert [part.count() for part in dashboard.parts().values()] == [1, 50, 0]


def test_run_checks_reports_failed_checks(spark, loan_table, tmp_path):
    report = run_checks(spark, loan_table, f"{tmp_path}/absent")
    assert sorted(report.failed) == ["amount_positive", "rate_positive", "scores_exist"]
    assert (report.passed, report.violations) == (False, 2)
    valid_table = write_parquet(
        tmp_path / "clean.parquet", [loan(1, loan_amnt=None)], schema.LOANS
    )
    assert run_checks(spark, valid_table, valid_table).passed


def test_quartiles_interpolate_between_ranks(spark):
    loans_df = frame(
        spark, [loan(n, loan_amnt=float(n)) for n in (1, 2, 3, 4)], schema.LOANS
    )
    assert collect_rows(amount_box_stats(loans_df)) == [
        ("A", 4, 1.5, 2.5, 3.5, 1, 4, 0)
    ]


def test_roc_auc_and_classification_report_match_expected_values(spark):
    rows = [(0, 0.1), (0, 0.4), (0, 0.6), (1, 0.4), (1, 0.9)]
    predictions_df = frame(spark, rows, "default_flag int, default_probability double")
    assert collect_rows(roc_auc(predictions_df)) == [(2, 3, 0.75)]
    assert_same_rows(
        classification_report(predictions_df).select("report_row", "f1", "accuracy"),
        [
            ("0", 2 / 3, 0.6),
            ("1", 0.5, 0.6),
            ("macro avg", 7 / 12, 0.6),
            ("weighted avg", 0.6, 0.6),
        ],
    )


def test_publish_writes_all_parts_of_both_dashboards(
    spark, small_dir, tmp_path, caplog
):
    def publish_and_count_rows(dashboard) -> dict:
        names = publish_dashboard(dashboard, str(tmp_path))
        return {name: read_table(spark, f"{tmp_path}/{name}").count() for name in names}

    counts = publish_and_count_rows(
        open_portfolio_dashboard(spark, get_table_path(small_dir, "loans"))
    )
    assert set(counts) == {
        "filter_options",
        "panels",
        "top_segments",
        "box_stats",
        "preview",
    }
    assert (counts["top_segments"], counts["preview"]) == (20, 100) and min(
        counts.values()
    ) > 0
    dashboard = open_score_dashboard(spark, get_table_path(small_dir, "past_scores"))
    assert publish_and_count_rows(dashboard) == {
        "summary": 4,
        "histogram": 50,
        "preview": 100,
    }
    loan_counts = collect_rows(dashboard.summary(), "loan_count")
    assert loan_counts == sorted(loan_counts, reverse=True)
    assert (
        publish_and_count_rows(open_score_dashboard(spark, f"{tmp_path}/absent"))[
            "preview"
        ]
        == 0
    )
    assert "no scores" in caplog.text
