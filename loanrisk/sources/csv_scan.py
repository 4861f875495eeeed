"""Split CSV files into records in parallel, with support for multiline quoted fields.

A task that reads a block from the middle of a file has two unknowns: whether the block starts
inside a quoted field, and whether a quote left open at its end is closed later (if not, the quote
is literal text; see ``csv_text``). The task therefore evaluates all four quote state *cases* and
groups its lines into *chunks* that belong to one record in every case. One summary row per block is
then used to resolve the actual case and the number of preceding records. Only the few records that
span blocks are shuffled, the files are read once, and a file's records are independent of both its
input splits and the other files.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.csv_text import closes_quotes, ends_inside_quotes, is_blank
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.session import checkpoint, ship_library
from loanrisk.sources.text_files import (
    TextSource,
    read_lines,
    checkpoint_lines,
    strip_line_ending,
)

# A case is a bitmask of these flags. Case n is described by bit n of `inside_before` and
# `inside_after`, and by element n of `records`, the running count of records started in the block.
_STARTS_INSIDE, _CLOSED_LATER = 1, 2
_QUOTE_STATE_CASES = range(4)
_CHUNK_SCHEMA = (
    "file_key bigint, block bigint, piece int, text string, records array<int>, inside_before int, "
    "inside_after int, is_last boolean, block_closes boolean"
)


def scan_records(
    spark: SparkSession, source: TextSource
) -> tuple[DataFrame, DataFrame]:
    """Scan CSV files and return a DataFrame of headers and a DataFrame of data records.

    Blank lines are skipped. Each file has a ``file_id``, a ``file_name`` and a ``header``, which is
    its first record, or null if it has none. Each data record has a ``file_id``, its raw ``line``
    and a 1-based ``row_id`` that is sequential across all files.
    """
    ship_library(spark)
    listing, lines = read_lines(spark, source)
    lines = lines.withColumn("line", F.explode(_split_keeping_line_ends(F.col("line"))))
    line = strip_line_ending(F.col("line"))
    line_flags = {
        "blank": is_blank(line),
        "opens": ends_inside_quotes(line),
        "stays_open": ~line.contains('"')
        | ends_inside_quotes(F.concat(F.lit('"'), line)),
        "closes": closes_quotes(line),
    }
    chunks = checkpoint_lines(
        lines.withColumns(line_flags).mapInArrow(_iter_chunks, _CHUNK_SCHEMA),
        "csv-pieces",
    )
    blocks = broadcast_if_small(_settle(chunks.where("is_last"), listing))

    case = F.col("case")
    records_started = F.get("records", case)
    resolved_chunks = chunks.join(blocks, ["file_key", "block"]).withColumns(
        {
            "row_id": F.col("row_shift") + records_started,
            "is_header": F.col("records_before") + records_started == 1,
            "is_cut": _is_bit_set("inside_before", case)
            | _is_bit_set("inside_after", case),
            "line": strip_line_ending(F.col("text")),
        }
    )
    resolved_chunks = resolved_chunks.where(F.col("is_cut") | ~is_blank(F.col("line")))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("block", "piece", "text")))
    reassembled = checkpoint(
        resolved_chunks.where("is_cut OR is_header")
        .groupBy("row_id", "file_id", "is_header")
        .agg(strip_line_ending(F.array_join(sorted_chunks["text"], "")).alias("line"))
    )
    headers = reassembled.where("is_header").select(
        "file_id", F.col("line").alias("header")
    )
    records = (
        resolved_chunks.where("NOT is_cut")
        .select(*reassembled.columns)
        .union(reassembled)
    )
    return (
        listing.drop("file_key").join(headers, "file_id", "left"),
        records.where("NOT is_header").drop("is_header"),
    )


def _split_keeping_line_ends(line: Column) -> Column:
    """Restore the trailing LF and split after each bare CR, preserving line endings."""
    terminated_line = F.concat(line, F.lit("\n"))
    has_bare_cr = strip_line_ending(line).contains("\r")
    return F.when(has_bare_cr, F.split(terminated_line, r"(?<=\r)(?!\n)")).otherwise(
        F.array(terminated_line)
    )


def _settle(last_chunks: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve each block's actual ``case`` and the offsets for its record numbers."""
    file_window = Window.partitionBy("file_key")
    running_window = file_window.orderBy("block")
    lookahead_window = file_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closed_later = F.last("block_closes", ignorenulls=True).over(lookahead_window)

    # A block either ends in a fixed quote state, or preserves or flips its initial state.
    case = F.col("case")
    from_outside, from_inside = (
        _is_bit_set("inside_after", case + flag) for flag in (0, _STARTS_INSIDE)
    )
    fixed_state = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("flips")
    )
    ends_inside = (
        F.zeroifnull(F.last(fixed_state, ignorenulls=True).over(running_window))
        + F.col("flips")
    ) % 2

    records_started = F.get("records", case)
    has_header = (F.col("records_before") == 0) & (records_started > 0)
    blocks = (
        last_chunks.select(
            "file_key", "block", "records", "inside_after", "block_closes"
        )
        .withColumn("case", F.when(closed_later, _CLOSED_LATER).otherwise(0))
        .withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn("ends_inside", ends_inside.cast("int"))
        .withColumn(
            "case",
            case + _STARTS_INSIDE * F.lag("ends_inside", 1, 0).over(running_window),
        )
        .withColumn(
            "records_before",
            F.sum(records_started).over(running_window) - records_started,
        )
        .join(listing, "file_key", "left")
        .withColumn(
            "file_id", F.coalesce("file_id", F.raise_error("A file was not listed"))
        )
    )
    return (
        sort_within_groups(blocks, ["file_id", "block"])
        .running_sum("rows", records_started - has_header.cast("int"))
        .frame()
        .withColumn("row_shift", F.col("rows") - records_started)
        .select("file_key", "block", "file_id", "case", "records_before", "row_shift")
    )


def _is_bit_set(mask_column: str, case: Column) -> Column:
    return F.bit_get(mask_column, case) == 1


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block_slices in groupby(
        _split_batches_by_block(batches), key=lambda item: item[0]
    ):
        yield _split_block_into_chunks(
            pa.concat_batches([lines for _, lines in block_slices])
        )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        file_keys = batch["file_key"].to_numpy()
        blocks = batch["block"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_keys[1:] != file_keys[:-1]) | (blocks[1:] != blocks[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (file_keys[start], blocks[start]), batch[start:end]


def _split_block_into_chunks(lines: pa.RecordBatch) -> pa.RecordBatch:
    blank, opens, stays_open = map(
        np.asarray, lines.select(["blank", "opens", "stays_open"])
    )
    close_flags = np.asarray(lines["closes"].drop_null())
    next_flag_index = np.cumsum(np.asarray(lines["closes"].is_valid()))
    in_quotes = []
    for case in _QUOTE_STATE_CASES:
        will_close = np.append(close_flags, bool(case & _CLOSED_LATER))[next_flag_index]
        in_quotes.append(
            _compute_quote_states(
                opens & will_close, stays_open & will_close, case & _STARTS_INSIDE
            )
        )
    in_quotes = np.column_stack(in_quotes)

    boundaries = np.flatnonzero(
        np.concatenate([[True], ~in_quotes[1:-1].all(axis=1), [True]])
    )
    starts = boundaries[:-1]
    masks = (in_quotes[boundaries] @ (1 << np.array(_QUOTE_STATE_CASES))).astype(
        np.int32
    )
    record_counts = np.cumsum(
        ~in_quotes[:-1] & ~blank[:, None], axis=0, dtype=np.int32
    )[starts].ravel()
    block_closes = pa.scalar(
        bool(close_flags[0]) if len(close_flags) else None, pa.bool_()
    )
    return pa.record_batch(
        {
            "file_key": lines["file_key"].take(starts),
            "block": lines["block"].take(starts),
            "piece": starts.astype(np.int32),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(boundaries, lines["line"]), ""
            ),
            "records": pa.ListArray.from_arrays(
                np.arange(len(boundaries)) * len(_QUOTE_STATE_CASES), record_counts
            ),
            "inside_before": masks[:-1],
            "inside_after": masks[1:],
            "is_last": starts == starts[-1],
            "block_closes": pa.repeat(block_closes, len(starts)),
        }
    )


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_state: int
) -> np.ndarray:
    """Return whether the parser is inside quotes before each line and after the last one."""
    from_outside, from_inside = (
        np.append(bool(initial_state), states) for states in (from_outside, from_inside)
    )
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_fixed_index = np.maximum.accumulate(
        np.arange(len(flip_parity)) * (from_outside == from_inside)
    )
    return (from_outside ^ flip_parity)[last_fixed_index] ^ flip_parity
