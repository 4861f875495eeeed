"""DataFrame and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanrisk.operators.scaling import fits_broadcast
from loanrisk.session import ship_library

# Intermediate arrays are many times larger than the text. At this size they fit in the CPU cache.
BATCH_BYTES = 1 << 19

_MAX_SALTED_KEYS = 10_000


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct to avoid name collisions with helper ``columns``."""
    helper_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *helper_columns)


def unwrap_rows(wrapped: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``wrap_rows`` and append ``added_columns``, replacing columns of the same name."""
    original_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *added_columns
    )


def batch_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice strings or binaries into batches of up to ``max_bytes``, or of one oversized value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to texts batched by bytes; nulls become empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[batch_slice].fill_null(""))
            for batch_slice in batch_by_bytes(texts, batch_bytes)
        ]
        return pa.chunked_array(
            [c.cast(arrow_type) for c in chunks], arrow_type
        ).combine_chunks()

    ship_library(SparkSession.active())
    # Marked nondeterministic so the optimiser does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_in_batches, spark_type).asNondeterministic()


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    spread_by: str,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Left-join a materialised ``lookup`` with one row per key to a possibly skewed ``df``.

    The lookup is broadcast if its measured size allows. Otherwise the hottest keys, ranked by the
    row counts in its ``count_col``, are salted with a hash of the ``spread_by`` column of ``df``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, "left")
    salts_per_key = F.ceil(F.col(count_col) / rows_per_task).alias("_salts")
    hot_keys = lookup.where(F.col(count_col) > rows_per_task).select(
        join_key, salts_per_key
    )
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("_salts"), join_key).limit(_MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    salt_values = F.explode(F.sequence(F.lit(0), n_salts - 1))
    lookup = lookup.join(hot_keys, join_key, "left").withColumn("_salt", salt_values)
    return (
        df.drop("_salts")
        .join(lookup.drop("_salts"), [join_key, "_salt"], "left")
        .drop("_salt")
    )
