"""Aggregation of loans into profiles: distinct combinations of bins and category values.

MLlib's trees split a measure only at the edges of a few quantile bins, so they cannot distinguish
loans with the same bins and categories. Training on count-weighted profiles still accounts for
every loan, and scoring each profile once gives every loan its exact score. In both cases the
forest's cost no longer grows with the size of the portfolio.
"""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.reshape import unpivot_columns
from loanrisk.operators.scaling import (
    broadcast_if_small,
    repartition_small_scan,
    repartition_deterministically,
)
from loanrisk.schema import CATEGORIES, LABEL, MEASURES
from loanrisk.session import checkpoint

BIN_COLS = tuple(f"{name}_bin" for name in MEASURES)
PROFILE_COLS = BIN_COLS + CATEGORIES
LOAN_COUNT_COL = "loans"

# Values are pre-aggregated into histogram cells 0.5% wide; under 300,000 cells cover all doubles.
_CELLS_PER_UNIT = 200


def fit_bins(examples: DataFrame, max_bins: int) -> Bucketizer:
    """Fit up to ``max_bins`` approximately equal-frequency bins for each measure.

    Bin edges come from exact counts. A quantile sketch would make them depend on row order, so
    training on the same loans would not be reproducible.
    """
    cell = F.floor(F.asinh("value") * _CELLS_PER_UNIT).alias("cell")
    measure_window = Window.partitionBy("measure")
    loans_below = F.sum(LOAN_COUNT_COL).over(measure_window.orderBy("cell")) - F.col(
        LOAN_COUNT_COL
    )
    bin_starts = (
        examples.select(unpivot_columns(MEASURES, "measure"))
        .groupBy("measure", cell)
        .agg(F.count("*").alias(LOAN_COUNT_COL), F.min("value").alias("start"))
        .withColumn(
            "bin",
            F.floor(
                max_bins * loans_below / F.sum(LOAN_COUNT_COL).over(measure_window)
            ),
        )
        .groupBy("measure", "bin")
        .agg(F.min("start").alias("start"))
        .collect()
    )

    def get_splits(name: str) -> list[float]:
        edges = sorted(
            row.start for row in bin_starts if row.measure == name and row.bin > 0
        )
        return [-math.inf, *(edges or [0.0]), math.inf]

    return Bucketizer(
        inputCols=MEASURES,
        outputCols=BIN_COLS,
        splitsArray=[get_splits(name) for name in MEASURES],
    )


def count_profiles(examples: DataFrame, binning: Bucketizer) -> DataFrame:
    """Count the ``loans`` per profile and class."""
    return (
        binning.transform(examples)
        .groupBy(*PROFILE_COLS, LABEL)
        .agg(F.count("*").alias(LOAN_COUNT_COL))
    )


def store_training_profiles(
    examples: DataFrame, binning: Bucketizer, rows_per_profile: int
) -> DataFrame:
    """Materialize the profile counts in deterministic partitions sized for ``expand_profiles``."""
    profile_counts = count_profiles(examples, binning)
    return repartition_deterministically(
        profile_counts,
        *PROFILE_COLS,
        LABEL,
        copies=_replication_factor(rows_per_profile),
    )


def expand_profiles(profiles: DataFrame, rows_per_profile: int) -> DataFrame:
    """Explode each profile to one row per loan, up to ``rows_per_profile``, splitting ``loans`` evenly.

    Bootstrap sampling draws whole rows, so a single-row profile would be left out of about a third
    of the trees.
    """
    copies = _replication_factor(rows_per_profile)
    return profiles.withColumn(
        LOAN_COUNT_COL,
        F.explode(F.array_repeat(F.col(LOAN_COUNT_COL) / copies, copies)),
    )


def build_training_rows(
    examples: DataFrame, binning: Bucketizer, rows_per_profile: int
) -> DataFrame:
    """Return the forest's training rows in training order, without feature encoding."""
    return expand_profiles(
        store_training_profiles(examples, binning, rows_per_profile), rows_per_profile
    )


def apply_per_profile(
    binned: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive row-wise transform whose added columns depend only on ``PROFILE_COLS``.

    The transform runs on the distinct profiles, and its results are broadcast-joined back to the
    rows. Profiles that differ only in their last bin share one lookup row, since the join key is
    larger than the values. If the lookup is still too large to broadcast, the join shuffles, which
    is far cheaper per row than the transform.
    """
    results = transform(
        repartition_small_scan(checkpoint(binned.select(*PROFILE_COLS).distinct()))
    )
    added_cols = [name for name in results.columns if name not in PROFILE_COLS]
    join_keys = [*BIN_COLS[:-1], *CATEGORIES]
    last_bin = F.col(BIN_COLS[-1])
    results_by_bin = F.map_from_entries(
        F.collect_list(F.struct(last_bin, F.struct(*added_cols)))
    )
    lookup = broadcast_if_small(
        results.groupBy(*join_keys).agg(results_by_bin.alias("_by_bin"))
    )
    return (
        binned.join(lookup, join_keys)
        .withColumn("_own", F.try_element_at("_by_bin", last_bin))
        .where(F.isnotnull("_own"))
        .select(*binned.columns, "_own.*")
    )


def _replication_factor(rows_per_profile: int) -> Column:
    return F.least(F.col(LOAN_COUNT_COL), F.lit(rows_per_profile)).cast("int")
