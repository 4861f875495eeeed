"""Tests that every deterministic query matches its reference SQL definition."""

import pytest

from loanrisk.operators.scaling import BROADCAST_LIMIT_SETTING
from loanrisk.queries.catalog import all_queries
from loanrisk.queries.definitions import load_sql_definitions
from tests.support import assert_matches_sql, setting

QUERIES = all_queries()
DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    # Disable AQE coalescing so edge-case data stays in many partitions; other datasets use the default.
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", tables != "odd_dir"
    ):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, DEFINITIONS[name])


@pytest.mark.parametrize(
    "name",
    ["ingest_validated", "loans_upsert", "run_log_summary", "reload_diff"],
)
def test_query_matches_sql_definition_with_broadcast_disabled(spark, odd_dir, name):
    with setting(spark, BROADCAST_LIMIT_SETTING, -1):
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, DEFINITIONS[name])
