"""Tests that random splits have exact sizes and are independent of partitioning."""

import math
from collections import Counter

import pytest

from loanrisk.ml.splits import with_folds, with_split
from loanrisk.queries.model import stratified_split, training_set
from loanrisk.schema import LABEL
from tests.support import assert_same_rows, frame, collect_rows


def make_examples_df(spark, num_negative, num_positive):
    return frame(
        spark,
        enumerate([0] * num_negative + [1] * num_positive),
        f"id bigint, {LABEL} int",
    )


@pytest.mark.parametrize(
    "sizes, held_out",
    [
        ((0, 0), (0, 0)),
        ((1, 0), (1, 0)),
        ((1, 1), (0, 1)),
        ((0, 11), (0, 3)),
        ((20, 1), (5, 0)),
        ((9, 3), (2, 1)),
        ((8571, 1430), (1715, 286)),
    ],
)
def test_holdout_sizes_are_exact(spark, sizes, held_out):
    counts = Counter(
        collect_rows(with_split(make_examples_df(spark, *sizes)), LABEL, "split")
    )
    assert (counts[0, "test"], counts[1, "test"]) == held_out
    assert sum(counts.values()) == sum(sizes)


@pytest.mark.parametrize("sizes", [(1000, 101), (5, 2), (7, 0)])
def test_fold_sizes_differ_by_at_most_one_within_each_class(spark, sizes):
    counts = Counter(
        collect_rows(with_folds(make_examples_df(spark, *sizes), 3), LABEL, "fold")
    )
    for label, size in enumerate(sizes):
        fold_sizes = [counts[label, fold] for fold in (1, 2, 3)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_is_random_but_reproducible(spark, medium_dir):
    split_rows = sorted(collect_rows(stratified_split(spark, medium_dir)))
    holdout_mask = [split == "test" for _, _, split in split_rows]
    midpoint = len(split_rows) // 2
    assert sum(holdout_mask) == math.ceil(len(split_rows) / 5)
    assert 0.17 < sum(holdout_mask[:midpoint]) / midpoint < 0.23

    repartitioned_df = training_set(spark, medium_dir).repartition(5, "grade")
    assert_same_rows(
        with_split(repartitioned_df).select("id", LABEL, "split"), split_rows
    )
    assert (
        sorted(collect_rows(with_split(repartitioned_df, seed=1), "id", LABEL, "split"))
        != split_rows
    )
