"""An exact similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Sets of very different sizes cannot match, so each set is compared only within its size band and
with the band below. Each band of a neighbourhood (see ``find_neighbourhoods``) is split into
bounded blocks, and each pair of blocks is a tile. Within a tile, the popcount of two XORed bitmaps
gives an upper bound on the overlap, and only the pairs that pass are intersected as sorted arrays.

Identical sets are deduplicated before tiling, and a tile returns a row per member instead of a row
per link. A large duplicate group is therefore neither sent to one task nor expanded into pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    to_binary,
)
from loanrisk.llm.components import find_connected_components
from loanrisk.llm.frames import (
    join_skewed_lookup,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from loanrisk.llm.neighbourhoods import find_neighbourhoods
from loanrisk.llm.similarity import Similarity, build_bitmap_signatures
from loanrisk.operators.scaling import apply_join_hint
from loanrisk.session import checkpoint_to_parquet

_BLOCK_SHINGLES = 500_000
_BITS_PER_SHINGLE = 4


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sets_per_block: int = 512,
    counters: int = 1 << 20,
) -> DataFrame:
    """Link all similar documents (``doc_id``, ``text``) and return one row per document.

    ``n_shingles`` is the size of its shingle set, ``n_links`` the number of other documents it
    matches, and ``component_id`` the lowest id in its connected component, including its own.

    A null text or one without words has an empty set and matches nothing. Rows with a null id are
    dropped. Rows with duplicate ids count as separate documents. ``sets_per_block`` (a tile's side
    length) and ``counters`` (see ``find_neighbourhoods``) only affect performance.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    sets = _build_shingle_sets(
        docs, find_neighbourhoods(docs, similarity, counters), similarity
    )
    candidates = sets.where(F.col("set_id").isNotNull())
    distinct_sets = _deduplicate_sets(candidates)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(similarity, tile)

    tiles = _assign_tiles(distinct_sets, similarity, sets_per_block).groupBy(
        "band", "low_block", "high_block"
    )
    tile_links = checkpoint_to_parquet(
        tiles.applyInArrow(compare, "node long, other long, links long"), "tile-links"
    )
    linked_sets = checkpoint_to_parquet(
        distinct_sets.select("set_id", "node", "first_id", "copies")
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(find_connected_components(tile_links), "node", "left")
        .withColumn("root", F.coalesce("root", "node")),
        "linked-sets",
    )
    components = linked_sets.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("members")
    )
    members = join_skewed_lookup(
        candidates, linked_sets, "set_id", "copies", spread_by="doc_id"
    )
    members = join_skewed_lookup(
        members,
        checkpoint_to_parquet(components, "components"),
        "root",
        "members",
        "doc_id",
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    members = members.select(
        "doc_id", "n_shingles", "component_id", n_links.alias("n_links")
    )
    singletons = sets.where(F.col("set_id").isNull()).select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    return members.union(singletons)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each ``jaccard_join`` component.

    Rows with a null id are dropped. If several rows share a retained id, the one with the lowest
    text hash is kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = (
        jaccard_join(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or(is_canonical).alias("stays"), F.count("*").alias("rows"))
        .where(~F.col("stays") | (F.col("rows") > 1))
    )
    duplicates = checkpoint_to_parquet(duplicates.drop("rows"), "near-duplicates")
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id")).where(F.col("doc_id").isNotNull())
    wrapped = wrapped.join(apply_join_hint(duplicates), "doc_id", "left")
    deduplicated = wrapped.where(F.col("stays").isNull()).select("row")
    if not duplicates.where("stays").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64("row.text")).alias("row")
        deduplicated = deduplicated.union(
            wrapped.where("stays").groupBy("doc_id").agg(canonical_row).select("row")
        )
    return unwrap_rows(deduplicated)


def _build_shingle_sets(
    docs: DataFrame, neighbourhoods: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each document's shingle count, plus its set and set id if it has a neighbourhood."""
    shingle_udf = make_text_udf(
        lambda texts: to_binary(*similarity.sets(texts)), "binary"
    )
    shingled = docs.join(apply_join_hint(neighbourhoods), "doc_id", "left").withColumn(
        "set", shingle_udf("text")
    )
    candidate_set = F.when(F.col("neighbourhood").isNotNull(), F.col("set"))
    sets = shingled.select(
        "doc_id",
        "neighbourhood",
        (F.length("set") / 8).cast("long").alias("n_shingles"),
        candidate_set.alias("shingles"),
        F.md5(candidate_set).alias("set_id"),
    )
    return checkpoint_to_parquet(sets, "shingle-sets")


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    shared_columns = [
        F.first(name).alias(name)
        for name in ("neighbourhood", "n_shingles", "shingles")
    ]
    distinct_sets = sets.groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *shared_columns
    )
    return checkpoint_to_parquet(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )


def _assign_tiles(
    sets: DataFrame, similarity: Similarity, sets_per_block: int
) -> DataFrame:
    """Replicate each set to its tiles in its own band and, flagged ``visitor``, the band below."""
    # Bands are slightly wider than the largest size ratio of a match, to allow for rounding.
    size_band = F.floor(F.log("n_shingles") / math.log(101 / similarity.percent))
    members = sets.withColumn("visitor", F.explode(F.lit([False, True]))).withColumn(
        "band",
        F.struct(
            "neighbourhood", (size_band - F.col("visitor").cast("int")).alias("size")
        ),
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )
    only_visitors = F.bool_and("visitor")
    bands = (
        members.groupBy("band")
        .agg(
            F.count("*").alias("sets"),
            n_blocks.alias("blocks"),
            only_visitors.alias("idle"),
        )
        .where((F.col("sets") > 1) & ~F.col("idle"))
    )
    return (
        join_skewed_lookup(
            members,
            checkpoint_to_parquet(bands.drop("idle"), "bands"),
            "band",
            "sets",
            "node",
            sets_per_block,
        )
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
        .withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band",
            F.least("block", "opposite").alias("low_block"),
            F.greatest("block", "opposite").alias("high_block"),
            *("block", "opposite", "visitor", "node", "copies", "shingles"),
        )
    )


def _compare_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return each linked set's count of matching documents and component root within the tile."""
    shingles, offsets = from_binary(tile["shingles"].combine_chunks(), np.uint64)
    block, opposite, visitor, node, copies = (
        tile[name].to_numpy()
        for name in ("block", "opposite", "visitor", "node", "copies")
    )
    sizes = np.diff(offsets)
    signature_words = math.ceil(sizes.max() * _BITS_PER_SHINGLE / 64)
    signatures = build_bitmap_signatures(
        shingles, row_indices(sizes), len(sizes), signature_words
    )
    diffs = _diff_from_majority(shingles, offsets)
    n_links = np.zeros(len(sizes), np.int64)
    roots = np.arange(len(sizes))
    for i in range(1, len(sizes)):
        # Pairs from the band above are compared there, and same-block pairs in the diagonal tile.
        candidates = np.flatnonzero(
            (block[:i] == opposite[i]) & ~(visitor[:i] & visitor[i])
        )
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[i]
        ).sum(1, dtype=np.int64)
        candidates = candidates[
            similarity.may_link(sizes[candidates], sizes[i], hamming_distances)
        ]
        if len(candidates):
            size_sum = sizes[candidates] + sizes[i]
            overlap = (
                size_sum - _symmetric_difference_sizes(*diffs, i, candidates)
            ) // 2
            candidates = candidates[similarity.is_reached(overlap, size_sum)]
            n_links[i] += copies[candidates].sum()
            n_links[candidates] += copies[i]
            roots[np.isin(roots, roots[candidates])] = i
    return pa.table({"node": node, "other": node[roots], "links": n_links}).filter(
        n_links > 0
    )


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's sorted symmetric difference from the majority shingles, and the offsets.

    Two diffs have the same symmetric difference as their sets, but are far shorter for near
    duplicates.
    """
    sets = np.split(shingles, offsets[1:-1])
    values, counts = np.unique(shingles, return_counts=True)
    majority = values[2 * counts > len(sets)]
    diffs = [
        np.setxor1d(shingle_set, majority, assume_unique=True) for shingle_set in sets
    ]
    return np.concatenate(diffs), lengths_to_offsets([len(diff) for diff in diffs])


def _symmetric_difference_sizes(
    values: np.ndarray, offsets: np.ndarray, index: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the symmetric difference size between sorted array ``index`` and each candidate."""
    probe = values[offsets[index] : offsets[index + 1]]
    sizes = offsets[candidates + 1] - offsets[candidates]
    if not len(probe):
        return sizes
    candidate_values = values[
        np.repeat(offsets[candidates], sizes) + positions_in_row(sizes)
    ]
    is_shared = (
        probe.take(np.searchsorted(probe, candidate_values), mode="clip")
        == candidate_values
    )
    return (
        len(probe)
        + sizes
        - 2 * np.bincount(row_indices(sizes)[is_shared], minlength=len(candidates))
    )
