"""Tests for the Jaccard similarity join (against brute force) and its graph and join helpers."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import queries
from loanrisk.llm.components import find_connected_components
from loanrisk.llm.frames import join_skewed_lookup
from loanrisk.llm.jaccard_join import drop_near_duplicates, jaccard_join
from loanrisk.llm.neighbourhoods import quantize_frequencies, find_neighbourhoods
from loanrisk.llm.similarity import Similarity
from tests.llm import support
from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
)
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    setting,
    collect_column_values,
)


def brute_force_clusters(texts: list, similarity: Similarity) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.width, 0) + 1) if words else []
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    component, degrees = list(range(len(shingle_sets))), Counter()
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j])
            union = len(shingles) + len(shingle_sets[j]) - overlap
            if shingles and 100 * overlap >= similarity.percent * union:
                degrees.update([i, j])
                low, high = sorted([component[i], component[j]])
                if low != high:
                    component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingles), component[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list:
    """Build texts of varying lengths, with variants above and below typical similarity thresholds."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO words"]
    for seed, size in enumerate(
        [3, 4, 5, 9, 24, 30, 50, 55, 100, 105, 200, 400, 1500, 20_000]
    ):
        text = prose(seed, size)
        texts += [
            text,
            text.upper(),
            *(apply_random_edits(text, 1 + size * n // 300, n) for n in range(10)),
        ]
        texts += [
            " ".join(text.split()[: size * percent // 100]) for percent in range(78, 92)
        ]
    return texts


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(2, 40)]
)
def test_join_matches_brute_force(spark, similarity):
    docs = support.with_clashing_columns(
        make_documents(spark, make_near_duplicate_texts()), "n_shingles"
    )
    assert_same_rows(
        jaccard_join(docs, similarity),
        brute_force_clusters(make_near_duplicate_texts(), similarity),
    )


def test_large_clusters_across_many_tiles_without_broadcasts(spark):
    texts = [prose(1)] * 300 + [
        apply_random_edits(prose(2, 150), 1 + n % 4, n) for n in range(400)
    ]
    texts += [f"{prose(3, 60)} {prose(n, n % 30)}" for n in range(100, 400)]
    with setting(spark, *NO_BROADCASTS):
        result = jaccard_join(
            make_documents(spark, texts), Similarity(4, 85), 32, counters=4096
        )
        assert_same_rows(result, brute_force_clusters(texts, Similarity(4, 85)))


def test_similarity_threshold_is_inclusive(spark):
    words = prose(1, 23).split()
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    result = jaccard_join(
        make_documents(spark, texts, ids=[-5, 2**62, 7]), Similarity(4, 85)
    )
    assert_same_rows(result, [(-5, 20, -5, 1), (2**62, 17, -5, 1), (7, 16, 7, 0)])


def test_shared_boilerplate_produces_few_candidates(spark):
    texts = [f"{prose(0, 100)} {prose(n, 100)}" for n in range(1, 600)]
    assert find_neighbourhoods(make_documents(spark, texts), Similarity()).count() < 30


@pytest.mark.parametrize(("usual", "crowd"), [(50, 1_000), (15_000_000, 100_000)])
def test_random_noise_does_not_saturate_counters_at_any_corpus_size(usual, crowd):
    counts = np.random.default_rng(1).poisson(usual, 1 << 16)
    counts[:3] += crowd
    assert np.flatnonzero(quantize_frequencies(counts) == 255).tolist() == [0, 1, 2]


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    expected = support.run_reference_sql("near_duplicate_components", docs)
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    texts = [
        prose(1),
        prose(1),
        apply_random_edits(prose(1), 1, 0),
        prose(2),
        prose(3),
        None,
        None,
        None,
    ]
    docs = make_documents(spark, texts, ids=[4, 4, 9, 5, None, 6, 7, 7])
    deduplicated = drop_near_duplicates(support.with_clashing_columns(docs, "stays"))
    assert collect_column_values(deduplicated, "doc_id") == [4, 5, 6, 7]
    support.assert_keeps_clashing_columns(deduplicated)


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(1).sample(range(-(10**9), 10**9), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    pairs = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((n, star[0]) for n in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    roots = find_connected_components(
        frame(spark, edges, "node long, other long"), links_per_task=150
    )
    actual = collect_rows(
        roots.groupBy("root").agg(F.sort_array(F.collect_list("node")))
    )
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(members for _, members in actual) == sorted(map(sorted, expected))


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    keys = ["hot" if n < 900 else f"k{n}" for n in range(1000)]
    skewed_df = frame(spark, enumerate(keys), "n long, k string")
    lookup_df = frame(spark, [("hot", 900), ("k950", 1)], "k string, weight long")
    with setting(spark, *NO_BROADCASTS), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        joined = join_skewed_lookup(
            skewed_df, lookup_df, "k", "weight", "n", rows_per_task=20
        )
        actual = collect_rows(joined.select("weight", F.spark_partition_id()))
    assert Counter(weight for weight, _ in actual) == {900: 900, 1: 1, None: 99}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 500
