"""Tests that partitioned ordering matches window functions while avoiding a single large task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanrisk.operators.ordered import (
    take_lowest_by_key,
    sort_within_groups,
    with_row_numbers,
)
from tests.support import assert_same_rows, frame, setting, collect_column_values


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None, None, *"abcdefghij"]
    records = [
        (
            rng.choice(groups),
            key,
            rng.randrange(9),
            key if rng.random() < 0.03 else None,
        )
        for key in rng.sample(range(-5000, 5000), 600)
    ]
    return frame(spark, records, "grp string, key bigint, amount bigint, rare bigint")


@pytest.mark.parametrize("within", [(), ("grp",)])
@pytest.mark.parametrize("slices", [1, 3, 25])
def test_ordered_operations_match_window_functions(spark, rows, slices, within):
    window = Window.partitionBy(*within).orderBy(F.desc("key"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    selective_filter = F.col("key") % 40 == 0
    expected = (
        rows.withColumn("total", F.sum("amount").over(window))
        .withColumn("before", F.last("rare", ignorenulls=True).over(preceding_window))
        .withColumn("after", F.first("rare", ignorenulls=True).over(following_window))
        .where(selective_filter)
        .withColumn("number", F.row_number().over(window))
    )
    with setting(spark, "spark.sql.shuffle.partitions", slices):
        actual = (
            sort_within_groups(rows, [F.desc("key")], within)
            .running_sum("total", F.col("amount"))
            .previous("before", F.col("rare"))
            .following("after", F.col("rare"))
            .where(selective_filter)
            .numbered("number")
        )
    assert_same_rows(actual.frame(), expected)


def test_skewed_group_is_spread_across_partitions(spark, rows):
    with setting(spark, "spark.sql.shuffle.partitions", 12):
        sorted_df = sort_within_groups(rows, ["key"], ["grp"]).frame()
    partition_sizes = collect_column_values(
        sorted_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 2 * 600 / 12


def test_row_numbers_follow_sort_order(rows):
    assert collect_column_values(
        with_row_numbers(rows, "n", ["key"]), "n", "key"
    ) == list(range(1, 601))


def test_row_numbers_are_consecutive_without_sort_order(rows):
    skewed_df = rows.repartition(30, "grp")
    assert collect_column_values(with_row_numbers(skewed_df, "n"), "n") == list(
        range(1, 601)
    )


@pytest.mark.parametrize("count", [0, 1, 77, 599, 600, 1000])
def test_take_lowest_by_key(rows, count):
    assert (
        collect_column_values(take_lowest_by_key(rows, "key", count), "key")
        == collect_column_values(rows, "key")[:count]
    )


def test_take_lowest_by_key_is_exact_beyond_sketch_accuracy(spark):
    keys = spark.range(300_007, numPartitions=5).select(
        (F.col("id") * 7919 % 300_007).alias("key")
    )
    lowest_keys = take_lowest_by_key(keys, "key", 1234)
    assert tuple(lowest_keys.agg(F.count("*"), F.max("key")).first()) == (1234, 1233)


def test_take_lowest_by_key_distinguishes_keys_beyond_double_precision(spark):
    keys = spark.range(2**62, 2**62 + 100)
    assert collect_column_values(take_lowest_by_key(keys, "id", 3), "id") == [
        2**62,
        2**62 + 1,
        2**62 + 2,
    ]
