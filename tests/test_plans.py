"""Tests for physical plan properties that determine performance at scale."""

import pytest
from pyspark.sql import functions as F

from loanrisk.operators.applications import valid_requests
from loanrisk.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    repartition_small_scan,
)
from loanrisk.operators.uploads import validate_uploads
from loanrisk.plans.dashboards import open_portfolio_dashboard
from loanrisk.queries.catalog import all_queries
from loanrisk.queries.folder import load, get_table_path
from loanrisk.sources.csv_files import from_uploads
from loanrisk.sources.loans import read_numbered_loans
from tests.support import setting, collect_column_values

QUERIES = all_queries() | {
    "panels": lambda spark, data_dir: open_portfolio_dashboard(
        spark, get_table_path(data_dir, "loans")
    ).panels()
}
SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "filtered_kpis",
        "status_counts",
        "top_risk_segments",
        "panels",
        "portfolio_cube",
    ],
)
def test_reports_scan_loans_once_and_use_only_equi_joins(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("/loans.parquet") == 1
    assert (
        "NestedLoop" not in plan
        and "Cartesian" not in plan
        and "installment" not in plan
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "In(grade, [C,D,E])" in plan_of(
        QUERIES["filter_portfolio"](spark, small_dir)
    )
    assert "IsNotNull(installment)" in plan_of(
        QUERIES["training_set"](spark, small_dir)
    )


def test_limits_apply_before_any_shuffle(spark, small_dir, plan_of):
    for name in ("preview_loans", "preview_scores"):
        plan = plan_of(QUERIES[name](spark, small_dir))
        assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "100, Partial" in plan_of(QUERIES["high_risk_watchlist"](spark, small_dir))


def test_row_numbering_and_stratified_split_do_not_shuffle_loans(
    spark, small_dir, plan_of
):
    _, numbered_df = read_numbered_loans(
        spark, get_table_path(small_dir, "loans"), "loan_id"
    )
    for df in (numbered_df, QUERIES["stratified_split"](spark, small_dir)):
        assert SHUFFLE not in plan_of(df) and "Window" not in plan_of(df)


def test_request_body_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(valid_requests(load(spark, small_dir, "applications"))).count(
            "from_json"
        )
        == 1
    )


def test_broadcasts_only_when_measured_size_is_within_limit(spark, plan_of):
    df = spark.range(1000)
    lookup = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert "BroadcastHashJoin" in plan_of(df.join(broadcast_if_small(lookup), "id"))
    with setting(spark, BROADCAST_LIMIT_SETTING, 50_000):
        assert "Broadcast" not in plan_of(df.join(broadcast_if_small(lookup), "id"))


def test_scan_with_enough_partitions_is_not_repartitioned(spark, plan_of):
    assert "Exchange" not in plan_of(
        repartition_small_scan(spark.range(1000, numPartitions=64))
    )


def test_skewed_upload_is_split_when_lookup_cannot_be_broadcast(spark):
    uploads = spark.range(300).selectExpr(
        "id AS upload_id", "'new.csv' AS file_name", "'grade' AS header_line"
    )
    lines = spark.range(60_000, numPartitions=12).selectExpr(
        "id AS line_id",
        "if(id % 3 = 0, 1, id % 300) AS upload_id",
        "md5(string(id)) AS csv_line",
    )
    with (
        setting(spark, BROADCAST_LIMIT_SETTING, -1),
        setting(spark, "spark.sql.shuffle.partitions", 20),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
    ):
        parsed = validate_uploads(from_uploads(uploads, lines)).parsed
    assert (
        max(
            collect_column_values(
                parsed.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 6000
    )
