"""Range sharding with sampled splitters: contiguous key ranges balanced by byte size.

A size-weighted sample of the keys gives quantile boundaries for many small ranges. Their actual
sizes are then computed, and each oversized range is resampled and split again. Consecutive ranges
form a shard, and a record's slot is its rank in its range plus the range's offset in the shard.

Records are ordered by key and then id, so even a hot key with a third of the data can be split.
Only range statistics and a few sampled keys per range are collected to the driver.
"""

import json
import math
from bisect import bisect_left
from itertools import accumulate, count, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.frames import unwrap_rows, wrap_rows
from loanrisk.session import create_small_dataframe, checkpoint_to_parquet
from loanrisk.sources.versions import publish

_MIN_INT64 = -(1 << 63)
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_SIZE_FACTOR = 2
# Fraction of a shard's size by which a boundary may shift to keep equal keys in the same shard.
_BOUNDARY_TOLERANCE = 0.03

Point = tuple[int, int]


class _Range(NamedTuple):
    size: int = 0
    records: int = 0
    first: Point | None = None
    last: Point | None = None


def shard_records(
    records: DataFrame,
    key: Column,
    record_id: Column,
    size: Column,
    shards: int,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add each record's zero-based ``shard`` and its consecutive zero-based ``slot`` in that shard.

    ``key``, ``record_id`` and ``size`` are integers; use a hash as the key to shuffle a corpus.
    Each boundary deviates from its target by at most 3% of a shard or half a record, whichever is
    larger, and keeps equal keys together within that tolerance. Null keys and ids sort first, and
    sizes that are null or below 1 are treated as 1. Records that tie on key and id get adjacent
    slots in arbitrary order. With fewer records than shards, some shards are empty.
    """
    spark = records.sparkSession
    sort_cols = (
        F.coalesce(column.cast("long"), F.lit(_MIN_INT64))
        for column in (key, record_id)
    )
    point = F.struct(
        *(column.alias(name) for column, name in zip(sort_cols, ("key", "id")))
    )
    wrapped_df = wrap_rows(
        records, point=point, weight=F.greatest(size.cast("long"), F.lit(1))
    )
    target_n_ranges = max(
        shards * ranges_per_shard, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    splitters, ranges = _build_balanced_ranges(
        checkpoint_to_parquet(wrapped_df.drop("row"), "shard-keys"), target_n_ranges
    )

    assignments_df = create_small_dataframe(
        spark,
        _assign_ranges_to_shards(ranges, shards),
        "range int, shard int, first_slot long",
    )
    rank = F.row_number().over(Window.partitionBy("range").orderBy("point"))
    wrapped_df = wrapped_df.withColumn("range", _range_index(splitters)).join(
        F.broadcast(assignments_df), "range", "left"
    )
    return unwrap_rows(
        wrapped_df.withColumn("slot", F.col("first_slot") + rank - 1), "shard", "slot"
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shuffle documents into shards by a hash of their text, and add ``size``, ``shard``, ``slot``.

    The size is the text's UTF-8 byte length plus one for a separator; null is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized_df = unwrap_rows(
        wrap_rows(docs, size=F.octet_length(text).cast("long") + 1), "size"
    )
    return shard_records(
        sized_df, F.xxhash64(text), F.col("doc_id"), F.col("size"), shards
    )


def write_shards(sharded_df: DataFrame, location: str) -> str:
    """Write Parquet partitioned by shard, each file sorted by slot, and return the output path."""
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    return publish(sharded_df.sparkSession, location, writer.parquet).path


def _build_balanced_ranges(
    points_df: DataFrame, target_n_ranges: int
) -> tuple[list[Point], list[_Range]]:
    """Split the key space repeatedly until no splittable range is oversized."""
    splitters: list[Point] = []
    for iteration in count():
        bucketed_df = points_df.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(bucketed_df, len(splitters) + 1)
        target_size = sum(key_range.size for key_range in ranges) / target_n_ranges
        oversized = {
            range_id: key_range
            for range_id, key_range in enumerate(ranges)
            if key_range.size > _MAX_RANGE_SIZE_FACTOR * target_size
            and key_range.first != key_range.last
        }
        if not oversized:
            return splitters, ranges
        samples = _sample_ranges(
            bucketed_df,
            list(oversized),
            target_size / _SAMPLES_PER_RANGE,
            seed=iteration,
        )
        for range_id, key_range in oversized.items():
            quantiles = _weighted_quantiles(
                samples.get(range_id, []), math.ceil(key_range.size / target_size)
            )
            # If the sample yields no usable splitter, split off the last record to ensure progress.
            splitters += quantiles - {key_range.first} or [key_range.last]
        splitters.sort()


def _range_index(splitters: list[Point]) -> Column:
    """Count the sorted splitters at or below a row's point using binary search."""
    splitters_json = json.dumps(
        [{"key": key, "id": record_id} for key, record_id in splitters]
    )
    bounds = F.from_json(F.lit(splitters_json), "array<struct<key: long, id: long>>")
    steps = F.lit([1 << power for power in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds, index + step - 1) <= F.col("point")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _collect_range_stats(bucketed_df: DataFrame, n_ranges: int) -> list[_Range]:
    stats_df = bucketed_df.groupBy("range").agg(
        F.sum("weight"), F.count("*"), F.min("point"), F.max("point")
    )
    ranges = [_Range()] * n_ranges
    for range_id, size, n_records, first, last in stats_df.collect():
        ranges[range_id] = _Range(size, n_records, tuple(first), tuple(last))
    return ranges


def _sample_ranges(
    bucketed_df: DataFrame, range_ids: list[int], interval: float, seed: int
) -> dict[int, list[tuple[Point, float]]]:
    """Sample about one point per ``interval`` of size in the given ranges, with sample weights."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "point"), 11) / float(
        1 << 53
    )
    sampled_df = bucketed_df.where(
        (uniform * interval < F.col("weight")) & F.col("range").isin(range_ids)
    )
    sampled_df = sampled_df.groupBy("range", "point").agg(
        F.sum(F.greatest("weight", F.lit(interval)))
    )
    by_range = groupby(sorted(sampled_df.collect()), key=lambda row: row["range"])
    return {
        range_id: [(tuple(point), weight) for _, point, weight in rows]
        for range_id, rows in by_range
    }


def _weighted_quantiles(
    sample: list[tuple[Point, float]], n_buckets: int
) -> set[Point]:
    """Return the points that split the sample into ``n_buckets`` of roughly equal weight."""
    cumulative_weights = [0, *accumulate(weight for _, weight in sample)]
    buckets = [
        int(weight * n_buckets / cumulative_weights[-1])
        for weight in cumulative_weights[:-1]
    ]
    return {
        point
        for (point, _), (previous, current) in zip(sample[1:], pairwise(buckets))
        if current > previous
    }


def _assign_ranges_to_shards(
    ranges: list[_Range], shards: int
) -> list[tuple[int, int, int]]:
    """Return the range id, shard and first slot for each range."""
    offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    shard_size = offsets[-1] / shards

    def boundary_cost(boundary: int, target_offset: float) -> tuple[bool, float]:
        deviation = abs(offsets[boundary] - target_offset)
        is_interior = 0 < boundary < len(ranges)
        splits_key = (
            is_interior and ranges[boundary - 1].last[0] == ranges[boundary].first[0]
        )
        return splits_key or deviation > _BOUNDARY_TOLERANCE * shard_size, deviation

    boundaries = [0]
    for target_offset in (shard_size * shard for shard in range(1, shards)):
        low, high = (
            bisect_left(
                offsets, target_offset + sign * _BOUNDARY_TOLERANCE * shard_size
            )
            for sign in (-1, 1)
        )
        candidates = range(
            max(low - 1, boundaries[-1]),
            max(min(high, len(ranges)), boundaries[-1]) + 1,
        )
        boundaries.append(
            min(
                (boundary_cost(boundary, target_offset), boundary)
                for boundary in candidates
            )[1]
        )

    assignments = []
    for shard, (start, end) in enumerate(pairwise([*boundaries, len(ranges)])):
        first_slots = accumulate(
            (key_range.records for key_range in ranges[start:end]), initial=0
        )
        assignments += [
            (range_id, shard, slot)
            for range_id, slot in zip(range(start, end), first_slots)
        ]
    return assignments
