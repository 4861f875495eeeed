"""Tests for the warehouse build and incremental dimension loads."""

import pytest

from loanrisk import schema
from loanrisk.queries.folder import load, create_scratch_database
from loanrisk.sources.loans import read_numbered_loans
from loanrisk.sources.tables import replace_table
from tests.support import (
    frame,
    collect_column_values,
)


def test_row_numbers_are_contiguous_for_multi_file_and_catalog_tables(
    spark, small_dir, tmp_path
):
    loans_df = load(spark, small_dir, "loans").repartition(7, "grade")
    for table in (f"{tmp_path}/loans", f"{create_scratch_database(spark)}.loans"):
        replace_table(loans_df, table)
        _, numbered_df = read_numbered_loans(spark, table, "n")
        assert collect_column_values(numbered_df, "n") == list(
            range(1, loans_df.count() + 1)
        )
