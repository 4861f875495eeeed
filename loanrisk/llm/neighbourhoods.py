"""Lossless partitioning of a corpus into neighbourhoods that never separate near duplicates.

Tiling whole size bands would be quadratic in the corpus size, so the join only tiles within
neighbourhoods. These rely on three properties:

1. If two matching sets are hash-partitioned into segments the same way, at least one pair of
   segments also matches. Segments have a few dozen shingles, so a 64-bit bitmap can summarise one
   regardless of text length.
2. Two matching segments share one of their rarest shingles, called anchors here, under any
   ordering that is the same for all documents (prefix filtering).
3. The bitmaps of two matching segments pass the bitmap filter.

Documents that share an anchor and pass the bitmap filter are neighbours, and a neighbourhood is a
connected component of that graph. Ordering by rarity keeps common passages from becoming anchors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    row_indices,
    positions_in_row,
    to_binary,
)
from loanrisk.llm.components import find_connected_components, find_local_roots
from loanrisk.llm.frames import batch_by_bytes
from loanrisk.llm.similarity import Similarity, build_bitmap_signatures
from loanrisk.session import ship_library

_SEGMENT_SHINGLES = 24
_COUNTER_SLICES = 256
_ANCHORS_PER_BUCKET = 100_000
# An anchor this far above the median count is hot; comparing its documents is left to the join.
_HOT_COUNT_THRESHOLD = 256
# In a very large corpus, random variation alone exceeds that threshold. A hot count must also exceed
# this many standard deviations, or unrelated documents would merge into one neighbourhood.
_HOT_STDDEVS = 8

# Sort key layout, from high bits to low: segment, quantised shingle count, shingle hash.
_COUNT_BITS, _HASH_BITS = 8, 32
_ANCHOR_BITS = _COUNT_BITS + _HASH_BITS
_HOT_GRADE = (1 << _COUNT_BITS) - 1


def find_neighbourhoods(
    docs: DataFrame, similarity: Similarity, n_counters: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id`` and ``neighbourhood`` for each document that may have a near duplicate.

    Shingle frequencies are estimated over the whole corpus in a broadcast table of ``n_counters``
    one-byte hashed counters. Too few counters enlarge neighbourhoods but do not affect correctness.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    counts = _count_shingles(docs, similarity, math.ceil(n_counters / _COUNTER_SLICES))
    grades = spark.sparkContext.broadcast(quantize_frequencies(counts))
    anchors = docs.mapInArrow(
        partial(_generate_anchor_rows, similarity, grades),
        "anchor long, doc_id long, bitmap long, size int",
    )
    expected_anchors = counts.sum() * (
        1 - similarity.percent / 100 + 1 / _SEGMENT_SHINGLES
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(8 * n_partitions, int(expected_anchors / _ANCHORS_PER_BUCKET))
    # Documents sharing a hot anchor are not compared here, so they need not be co-located.
    bucket_key = F.when(F.col("size") == 0, F.xxhash64("doc_id")).otherwise(
        F.col("anchor")
    )

    def link_bucket(bucket: pa.Table) -> pa.Table:
        return _link_neighbours(similarity, bucket)

    bucketed = anchors.withColumn(
        "bucket", F.pmod(bucket_key, F.lit(n_buckets))
    ).groupBy("bucket")
    links = bucketed.applyInArrow(link_bucket, "node long, other long")
    return find_connected_components(links).toDF("doc_id", "neighbourhood")


def _counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return ((shingles & 0xFFFFFFFF) * np.uint64(n_counters) >> 32).view(np.int64)


def _count_shingles(
    docs: DataFrame, similarity: Similarity, slice_length: int
) -> np.ndarray:
    """Count the (document, shingle) pairs that hash to each counter."""
    n_counters = slice_length * _COUNTER_SLICES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int32)
        for batch in batches:
            for batch_slice in batch_by_bytes(batch["text"]):
                shingles, _ = similarity.sets(batch["text"][batch_slice])
                np.add.at(counts, _counter_indices(shingles, n_counters), np.int32(1))
        if counts.any():
            starts = np.arange(0, n_counters + 1, slice_length)
            yield pa.record_batch(
                {"start": starts[:-1], "counts": to_binary(counts, starts)}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slice_length, np.int64)
        for batch in batches:
            total += (
                from_binary(batch["counts"], np.int32)[0]
                .reshape(-1, slice_length)
                .sum(axis=0)
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "counts": [total.tobytes()]}
        )

    schema = "start long, counts binary"
    slices = docs.select("text").mapInArrow(count_partition, schema).groupBy("start")
    totals = np.zeros(n_counters, np.int64)
    for start, counts in slices.applyInArrow(merge_counts, schema).collect():
        totals[start : start + slice_length] = np.frombuffer(counts, np.int64)
    return totals


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Map each count to a one-byte quantile grade, reserving the highest for hot counters."""
    bin_edges = np.quantile(counts, np.linspace(0, 1, _HOT_GRADE + 1)[1:-1])
    one_stddev_below, median = np.quantile(counts, [0.16, 0.5])
    is_hot = counts > median + max(
        _HOT_COUNT_THRESHOLD, _HOT_STDDEVS * (median - one_stddev_below)
    )
    return np.where(is_hot, _HOT_GRADE, np.searchsorted(bin_edges, counts)).astype(
        np.uint8
    )


def _generate_anchor_rows(
    similarity: Similarity, grades: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's anchors for its own segment count and those of possible smaller matches."""
    for batch in batches:
        for batch_slice in batch_by_bytes(batch["text"]):
            doc_ids = batch["doc_id"][batch_slice].to_numpy()
            shingles, offsets = similarity.sets(batch["text"][batch_slice])
            sizes = np.diff(offsets)
            n_segments = _segment_count(sizes)
            min_segments = _segment_count(similarity.least_overlap(sizes))
            while (is_active := (n_segments >= min_segments) & (sizes > 0)).any():
                sets = (
                    doc_ids[is_active],
                    shingles[np.repeat(is_active, sizes)],
                    sizes[is_active],
                )
                yield _build_anchor_batch(
                    similarity, grades.value, *sets, n_segments[is_active]
                )
                n_segments //= 2


def _segment_count(sizes: np.ndarray) -> np.ndarray:
    """Return the largest power of two that leaves ``_SEGMENT_SHINGLES`` per segment, at least 1."""
    _, bit_length = np.frexp(np.maximum(sizes // _SEGMENT_SHINGLES, 1))
    return 1 << (bit_length.astype(np.int64) - 1)


def _build_anchor_batch(
    similarity: Similarity,
    grades: np.ndarray,
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    n_segments: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per anchor, with its segment's bitmap and size. Size 0 marks a hot anchor."""
    segment_to_set = row_indices(n_segments)
    local_segment = (shingles >> 32).view(np.int64) * np.repeat(n_segments, sizes) >> 32
    segment = np.repeat(np.cumsum(n_segments) - n_segments, sizes) + local_segment
    segment_sizes = np.bincount(segment, minlength=len(segment_to_set))
    signatures = (
        build_bitmap_signatures(shingles, segment, len(segment_to_set), 1)
        .ravel()
        .view(np.int64)
    )

    shingle_grades = grades[_counter_indices(shingles, len(grades))].astype(np.int64)
    hashes = (shingles & (1 << _HASH_BITS) - 1).view(np.int64)
    keys = np.sort(segment << _ANCHOR_BITS | shingle_grades << _HASH_BITS | hashes)
    prefix_lengths = np.minimum(
        segment_sizes, segment_sizes - similarity.least_overlap(segment_sizes) + 1
    )
    segment = row_indices(prefix_lengths)
    keys = keys[
        (np.cumsum(segment_sizes) - segment_sizes)[segment]
        + positions_in_row(prefix_lengths)
    ]
    keys &= (1 << _ANCHOR_BITS) - 1

    # The segment count plus the segment index uniquely identifies the hash range it covers.
    hash_range = (n_segments[segment_to_set] + positions_in_row(n_segments)).astype(
        np.uint64
    )
    is_hot = keys >> _HASH_BITS == _HOT_GRADE
    return pa.record_batch(
        {
            "anchor": mix64(
                keys.view(np.uint64) + hash_range[segment] * GOLDEN_GAMMA
            ).view(np.int64),
            "doc_id": doc_ids[segment_to_set[segment]],
            "bitmap": signatures[segment],
            "size": np.where(is_hot, 0, segment_sizes[segment]).astype(np.int32),
        }
    )


def _link_neighbours(similarity: Similarity, bucket: pa.Table) -> pa.Table:
    """Return a spanning forest of the neighbours in a bucket, treating hot anchors as nodes."""
    order = np.argsort(bucket["anchor"].to_numpy())
    anchor, doc_ids, bitmap, size = (
        bucket[name].to_numpy()[order]
        for name in ("anchor", "doc_id", "bitmap", "size")
    )
    roots = np.arange(len(doc_ids))
    rows = np.flatnonzero(size)
    offset = 0
    while True:
        offset += 1
        rows = rows[rows + offset < len(doc_ids)]
        rows = rows[anchor[rows] == anchor[rows + offset]]
        if not len(rows):
            break
        hamming_distances = np.bitwise_count(
            (bitmap[rows] ^ bitmap[rows + offset]).view(np.uint64)
        )
        candidates = rows[
            similarity.may_link(size[rows], size[rows + offset], hamming_distances)
        ]
        candidates = candidates[roots[candidates] != roots[candidates + offset]]
        if len(candidates):
            roots = find_local_roots(
                roots[candidates], roots[candidates + offset], len(doc_ids)
            )[roots]

    links = np.stack([doc_ids, np.where(size == 0, anchor, doc_ids[roots])])
    is_linked = (size == 0) | (roots != np.arange(len(doc_ids)))
    nodes, endpoints = np.unique(links[:, is_linked], return_inverse=True)
    return pa.table(
        {
            "node": nodes,
            "other": nodes[find_local_roots(*endpoints.reshape(2, -1), len(nodes))],
        }
    )
