"""Detect benchmark contamination using edit distance with pigeonhole filtering.

An item contaminates a document if it matches a passage within a budget of word insertions,
deletions and substitutions. If the item is split into budget + 1 segments, any such match contains
at least one segment unchanged. Each document is therefore searched for exact segment matches, and
only the window around each hit is verified with Myers' bit-parallel edit distance. No match within
the budget is missed.

Words are compared after NFKC normalisation, case folding and punctuation removal. Each Chinese or
Japanese character counts as one word. Documents are never shuffled for the search.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import row_indices, positions_in_row
from loanrisk.llm.frames import make_text_udf, unwrap_rows, wrap_rows
from loanrisk.llm.words import ASCII_PUNCTUATION_TO_SPACES, Words
from loanrisk.operators.scaling import apply_join_hint
from loanrisk.session import checkpoint_to_parquet

# The punctuation and spaces of the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
# Kana and the unified ideographs, which are written without spaces.
_CJK_CHARACTER_PATTERN = r"([\x{3040}-\x{30ff}\x{3400}-\x{9fff}])"
_PREFILTER_BITS = 22
_BLOCK_BYTES = 16 << 20
_LEAKS_TYPE = "array<struct<item_id: long, distance: long>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and minimum edit ``distance`` for each document-item match.

    An item's edit budget is ``error_percent`` of its word count, rounded down, so a very short item
    matches wherever its words appear consecutively. Items and documents without words never match,
    and documents with a null id are skipped. Duplicate rows in either table yield duplicate matches.

    The benchmark is broadcast in blocks of about ``block_bytes``, each of which requires one scan.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    leak_columns = _build_leak_columns(benchmark, error_percent, block_bytes)
    return reduce(
        DataFrame.union,
        (docs.select("doc_id", F.inline(block_leaks)) for block_leaks in leak_columns),
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``min_distance``, matching items as in ``find_leaks``.

    Each row is evaluated on its own text, including duplicates and rows with a null id. Null text
    is never flagged, and an empty benchmark flags nothing.
    """
    leaks = F.col("leaks")
    output_columns = {
        "contaminated": F.size(leaks) > 0,
        "n_items": F.size(F.array_distinct(leaks["item_id"])).cast("long"),
        "min_distance": F.array_min(leaks["distance"]),
    }
    rows = _with_leaks(
        docs, *_build_leak_columns(benchmark, error_percent, block_bytes)
    )
    return unwrap_rows(rows.withColumns(output_columns), *output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, leaving the rest unchanged."""
    rows = _with_leaks(
        docs, *_build_leak_columns(benchmark, error_percent, block_bytes)
    )
    return unwrap_rows(rows.where(F.size("leaks") == 0))


def least_edit_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Uses Myers' algorithm (1999). Each column of the distance matrix is encoded as bit vectors of
    its positive and negative vertical deltas, with one bit per pattern symbol.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return min_distance


class BenchmarkIndex:
    """A sorted index of segment hashes for one block of benchmark items (``item_id``, ``text``)."""

    def __init__(self, items: pa.Table, error_percent: int):
        words = normalise_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes
        self.offsets = words.offsets
        self.budgets = words.counts * error_percent // 100

        segment_counts = np.minimum(self.budgets + 1, words.counts)
        item_idx = row_indices(segment_counts)
        segment_idx = positions_in_row(segment_counts)
        start, end = (
            (segment_idx + offset) * words.counts[item_idx] // segment_counts[item_idx]
            for offset in (0, 1)
        )
        self.widths = np.unique(end - start).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self.widths:
            width_mask = end - start == width
            hashes[width_mask] = words.grams(width)[
                (words.offsets[item_idx] + start)[width_mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item_idx[order]
        self.start = start[order]
        # Prefilter on the hash prefix to skip the binary search for most of a document's n-grams.
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Map (text index, item index) to the minimum edit distance for matches within the budget."""
        words, min_distances = normalise_words(texts), {}
        for text_idx, item_idx, start, end in self._passages(words):
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            passage = words.hashes[start:end].tolist()
            max_edits = self.budgets[item_idx]
            # Lower bound: each pattern word missing from the passage costs at least one edit.
            if len(set(pattern).difference(passage)) <= max_edits:
                distance = least_edit_distance(pattern, passage)
                if distance <= min_distances.get((text_idx, item_idx), max_edits):
                    min_distances[text_idx, item_idx] = distance
        return min_distances

    def _passages(self, words: Words) -> list[list[int]]:
        """Return candidate word ranges as [text index, item index, start, end], merging overlaps."""
        passages = []
        for text_idx, item_idx, start, end in sorted({*self._hits(words)}):
            if (
                passages
                and passages[-1][:2] == [text_idx, item_idx]
                and start <= passages[-1][3]
            ):
                passages[-1][3] = end
            else:
                passages.append([text_idx, item_idx, start, end])
        return passages

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        for width in self.widths:
            ngrams = words.grams(width)
            positions = np.flatnonzero(
                self.sieve[(ngrams >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            lower, upper = (
                np.searchsorted(self.hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            segment_idx = np.repeat(lower, upper - lower) + positions_in_row(
                upper - lower
            )
            positions, item_idx = (
                np.repeat(positions, upper - lower),
                self.item[segment_idx],
            )
            text_idx = words.text_of[positions]
            aligned_start = positions - self.start[segment_idx]
            end = (
                aligned_start
                + self.offsets[item_idx + 1]
                - self.offsets[item_idx]
                + self.budgets[item_idx]
            )
            start = np.maximum(
                aligned_start - self.budgets[item_idx], words.offsets[text_idx]
            )
            end = np.minimum(end, words.offsets[text_idx + 1])
            yield from zip(
                text_idx.tolist(), item_idx.tolist(), start.tolist(), end.tolist()
            )


def normalise_words(texts: pa.Array) -> Words:
    """Normalise texts and split them into words for matching. The input must not contain nulls."""
    casefolded = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    space_delimited = pc.replace_substring_regex(
        pa.array(casefolded, pa.string()),
        f"{_UNICODE_PUNCTUATION_PATTERN}|{_CJK_CHARACTER_PATTERN}",
        r" \1 ",
    )
    return Words(space_delimited, ASCII_PUNCTUATION_TO_SPACES)


def _build_leak_columns(
    benchmark: DataFrame, error_percent: int, block_bytes: int
) -> list[Column]:
    """Build one array column per benchmark block, listing its items found in a row's ``text``."""
    if not 0 <= error_percent < 100:
        raise ValueError("The error budget must be from 0 to 99 percent")
    sc = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    leak_columns = []
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = sc.broadcast(BenchmarkIndex(block_items.toArrow(), error_percent))
        leak_columns.append(
            make_text_udf(partial(_find_leaks_in_batch, index), _LEAKS_TYPE)("text")
        )
    return leak_columns


def _find_leaks_in_batch(index: Broadcast, texts: pa.Array) -> pa.Array:
    leaks = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), distance in index.value.matches(texts).items():
        leaks[text_idx].append((index.value.item_ids[item_idx].as_py(), distance))
    return pa.array(
        leaks, pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()}))
    )


def _with_leaks(
    docs: DataFrame, first_block_leaks: Column, *other_block_leaks: Column
) -> DataFrame:
    """Wrap the rows and add a ``leaks`` column. The first block's matches need no join.

    A task holds only one block, so the remaining blocks are searched beforehand and joined in.
    """
    if not other_block_leaks:
        return wrap_rows(docs, leaks=first_block_leaks)
    # Include the id in the join key to avoid skew from duplicate texts.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    scans = (
        docs.select(join_key, F.explode(block_leaks).alias("leak"))
        for block_leaks in other_block_leaks
    )
    leaks_by_key = (
        reduce(DataFrame.union, scans)
        .groupBy("key")
        .agg(F.collect_set("leak").alias("more"))
    )
    rows = wrap_rows(docs, leaks=first_block_leaks, key=join_key).join(
        apply_join_hint(checkpoint_to_parquet(leaks_by_key, "leaks")), "key", "left"
    )
    return rows.withColumn("leaks", F.coalesce(F.concat("leaks", "more"), "leaks"))
