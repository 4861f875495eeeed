"""Stratified random splits with exact sizes per class.

Each loan's unique id is hashed with the seed, and each class is split at the hash ranks that give
the requested sizes. Only hashes near a cut point are sorted. The resulting assignment is a simple
per-row comparison, so it needs no shuffle and does not depend on partitioning or row order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordered import sort_within_groups
from loanrisk.schema import LABEL
from loanrisk.session import checkpoint

SEED = 42
TEST_SHARE = Fraction(1, 5)
TRAIN, TEST = "train", "test"

# Hashes are counted in 1024 buckets per class, keyed by their ten most significant bits.
_BUCKET_SHIFT = 54

# Maps the class sizes to the ranks after which each class is split.
_CutRule = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


class _RankLocation(NamedTuple):
    label: int
    bucket: int
    rank: int


def with_split(
    examples: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_share`` of the rows, rounded up, else ``train``.

    The test set contains a proportional number of risky loans, rounded half up.
    """

    def get_test_sizes(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(class_counts.values())
        n_test = math.ceil(total * test_share)
        n_risky = (2 * n_test * class_counts[1] + total) // (2 * total) if total else 0
        return {0: [n_test - n_risky], 1: [n_risky]}

    split_idx = _assign_strata_parts(examples, get_test_sizes, seed)
    return examples.withColumn("split", F.when(split_idx == 0, TEST).otherwise(TRAIN))


def with_folds(examples: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one."""

    def get_fold_boundaries(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [n * k // n_folds for k in range(1, n_folds)]
            for label, n in class_counts.items()
        }

    return examples.withColumn(
        "fold", _assign_strata_parts(examples, get_fold_boundaries, seed) + 1
    )


def _assign_strata_parts(examples: DataFrame, cut_rule: _CutRule, seed: int) -> Column:
    """Return each row's 0-based split index: the number of its class's cut points below its hash."""
    id_hash = F.xxhash64(F.lit(seed), F.col("id").cast("bigint"))
    hashes = examples.select(
        LABEL,
        F.shiftright(id_hash, _BUCKET_SHIFT).alias("bucket"),
        id_hash.alias("draw"),
    )
    histograms: dict[int, dict[int, int]] = {0: {}, 1: {}}
    for label, bucket, count in hashes.groupBy(LABEL, "bucket").count().collect():
        histograms[label][bucket] = count

    cut_ranks = cut_rule(
        {label: sum(counts.values()) for label, counts in histograms.items()}
    )
    locations = [
        _locate_rank(label, rank, histograms[label])
        for label in cut_ranks
        for rank in cut_ranks[label]
    ]
    cut_values = _collect_cut_values(hashes, locations)
    split_idx = F.lit(0)
    for location in locations:
        is_above_cut = id_hash > cut_values[location] if location.rank else F.lit(True)
        split_idx += ((F.col(LABEL) == location.label) & is_above_cut).cast("int")
    return split_idx


def _locate_rank(label: int, rank: int, histogram: Mapping[int, int]) -> _RankLocation:
    """Convert a rank within a class to a hash bucket and a rank within that bucket."""
    for bucket, count in sorted(histogram.items()):
        if rank <= count:
            return _RankLocation(label, bucket, rank)
        rank -= count
    return _RankLocation(label, 0, 0)


def _collect_cut_values(
    hashes: DataFrame, locations: Sequence[_RankLocation]
) -> dict[_RankLocation, int]:
    candidates = checkpoint(
        hashes.where(F.col("bucket").isin([location.bucket for location in locations]))
    )
    ranked = (
        sort_within_groups(candidates, ["draw"], within=[LABEL, "bucket"])
        .numbered("rank")
        .frame()
    )
    cut_rows = ranked.where(
        F.col("rank").isin([location.rank for location in locations])
    ).collect()
    return {
        _RankLocation(row[LABEL], row["bucket"], row["rank"]): row["draw"]
        for row in cut_rows
    }
