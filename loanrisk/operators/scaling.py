"""Helpers that keep query plans efficient at any input size."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.loanrisk.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_BITMAP_ROW_BYTES = 64

_PARTITION_STEP = 4
_ROWS_PER_PARTITION = 20_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and mark it for broadcast if it is within the limit.

    Broadcasting avoids shuffling the large side, so key skew has no effect. Above the limit the
    join shuffles, and adaptive query execution (AQE) splits the skewed partitions.
    """
    return apply_join_hint(checkpoint(lookup))


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame that is already stored or checkpointed."""
    return df.hint(choose_join_strategy(df))


def choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint for a DataFrame that is already stored or checkpointed."""
    return "broadcast" if fits_broadcast(df) else "shuffle_hash"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame's measured size is within ``spark.loanrisk.broadcastLimitBytes``."""
    text_bytes = F.octet_length(F.struct("*").cast("string"))
    row_bytes = text_bytes + _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_broadcast_limit(df)


def split_by_ids(df: DataFrame, stored_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``id`` is in ``stored_ids`` and all other rows.

    If there are too many ids to broadcast, a bitmap of their hashes is broadcast as a Bloom filter.
    Only the candidate matches are then shuffled for the exact join.
    """

    def split(
        source: DataFrame, lookup: DataFrame, on: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        return source.join(lookup, on, "left_semi"), source.join(
            lookup, on, "left_anti"
        )

    if fits_broadcast(stored_ids):
        return split(df, F.broadcast(stored_ids), "id")
    id_hash = F.xxhash64(F.col("id").cast("bigint"))
    word_index = F.pmod(
        F.shiftright(id_hash, 6), max(1, _get_broadcast_limit(df) // _BITMAP_ROW_BYTES)
    )
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap = checkpoint(
        stored_ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(mask) != 0)
    candidates, non_candidates = split(df, F.broadcast(bitmap), is_set)
    matched, false_positives = split(candidates, stored_ids.hint("shuffle_hash"), "id")
    return matched, false_positives.unionByName(non_candidates)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with at least one partition per core is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_deterministically(
    df: DataFrame, *keys: str, copies: Column | int = 1
) -> DataFrame:
    """Checkpoint rows in a layout that depends only on the row count and identifying ``keys``.

    MLlib draws random numbers by partition and row position. With this layout, a seed produces the
    same model regardless of how the input was stored, even when lost partitions are recomputed.
    Partitions are sized assuming each row will be replicated ``copies`` times.
    """
    df = checkpoint(df)
    total_rows = df.agg(F.sum(F.lit(copies))).first()[0] or 0
    steps = max(1, math.ceil(total_rows / (_ROWS_PER_PARTITION * _PARTITION_STEP)))
    return checkpoint(
        df.repartition(steps * _PARTITION_STEP, *keys).sortWithinPartitions(*keys)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by a non-null ``key``, regardless of how late the duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key.
    Deduplicating within each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, preventing predicate pushdown from duplicating an expensive ``value``."""
    return df.withColumn(name, F.explode(F.array(value)))


def _get_broadcast_limit(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return int(setting or _DEFAULT_BROADCAST_LIMIT)
