"""Tests for benchmark decontamination, checked against dynamic-programming edit distance."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import queries
from loanrisk.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    least_edit_distance,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, apply_random_edits, prose
from tests.support import assert_same_rows, frame, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
SMALL_VOCABULARY_TEXTS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=25).map(" ".join), min_size=1, max_size=4
)


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_matches(texts: list, items: list, error_percent: int) -> dict:
    matches = {}
    for item_id, pattern in enumerate(re.findall(r"\w+", item) for item in items):
        for doc_id, text in enumerate(texts):
            distance = reference_edit_distance(pattern, re.findall(r"\w+", text))
            if pattern and distance <= len(pattern) * error_percent // 100:
                matches[doc_id, item_id] = distance
    return matches


def test_bit_parallel_distance_matches_reference_across_pattern_lengths():
    rng = random.Random(3)
    for length in [1, 2, 5, 63, 64, 65, 130] * 10:
        pattern, text = (rng.choices("abc", k=k) for k in (length, rng.randrange(160)))
        assert least_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@given(SMALL_VOCABULARY_TEXTS, SMALL_VOCABULARY_TEXTS, st.sampled_from([0, 20, 35, 60]))
@settings(max_examples=300, deadline=None, database=None)
def test_benchmark_index_matches_brute_force(texts, items, error_percent):
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), error_percent
    )
    assert index.matches(pa.array(texts)) == brute_force_matches(
        texts, items, error_percent
    )


def test_find_leaks_matches_brute_force_with_multiple_blocks(spark):
    items = [prose(n, 10 + 9 * n) for n in range(8)]
    quotes = [apply_random_edits(items[n % 8], n // 4, n) for n in range(40)]
    texts = [
        f"{prose(100 + n, n)} {quote} {prose(50 + n, 9)}"
        for n, quote in enumerate(quotes)
    ]
    benchmark = frame(spark, enumerate(items), ITEMS_SCHEMA)
    expected = [
        (*pair, distance)
        for pair, distance in brute_force_matches(texts, items, 20).items()
    ]
    assert 20 < len(expected) < 40
    assert_same_rows(
        find_leaks(make_documents(spark, texts), benchmark, block_bytes=700), expected
    )


def test_detects_reformatted_items_among_edge_case_rows(spark):
    items = ["Wie groß ist die Straße, sagt’s?", "天下大势分久必合合久必分"]
    leaks = [
        "x “WIE GROSS”\nist die ｓtrasse — sagt's",
        "话说天下大势，分久必合，合久又分。",
    ]
    rows = [
        (1, items[0]),
        (1, items[0]),
        (None, items[1]),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = support.with_clashing_columns(
        frame(spark, rows, ITEMS_SCHEMA), "doc_id"
    )
    ids = [0, 0, 1, None, *range(2, 2 + len(EDGE_CASE_TEXTS))]
    docs = make_documents(spark, [leaks[0], *leaks, leaks[0], *EDGE_CASE_TEXTS], ids)
    docs = support.with_clashing_columns(docs, "n_items")

    flagged = flag_contamination(docs, benchmark)
    actual = collect_rows(
        flagged.where("contaminated"), "doc_id", "n_items", "min_distance"
    )
    assert_same_rows(actual, [(0, 1, 0), (0, 1, 0), (1, 1, 1), (None, 1, 0)])
    support.assert_keeps_clashing_columns(flagged)
    clean_docs = drop_contaminated(docs, benchmark)
    assert (clean_docs.columns, clean_docs.count()) == (
        docs.columns,
        len(EDGE_CASE_TEXTS),
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["a b"]), frame(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            make_documents(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        item["text"].casefold()
        for item in support.read_sample_rows(medium_dir, "benchmark")
    ]
    docs = support.read_sample_rows(medium_dir)
    exact_match_ids = {
        d["doc_id"] for d in docs if any(item in d["text"].casefold() for item in items)
    }
    result = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_rows_are_flagged_independently_regardless_of_block_size(spark, block_bytes):
    items = [prose(seed, 30) for seed in range(50, 56)]
    benchmark = frame(spark, list(enumerate(items)), "item_id long, text string")
    cases = [
        (1, " ".join(items), 6),
        (1, prose(1), 0),
        (2, None, 0),
        (None, prose(2), 0),
    ]
    cases += [
        (doc_id, f"{prose(3)} {item}", 1) for item in items for doc_id in (None, 3, 3)
    ]
    ids, texts, _ = zip(*cases)
    docs = make_documents(spark, texts, ids)
    flagged = flag_contamination(docs, benchmark, block_bytes=block_bytes)
    assert_same_rows(collect_rows(flagged, "doc_id", "text", "n_items"), cases)
    clean_docs = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert_same_rows(
        collect_rows(clean_docs, "doc_id", "text"),
        [case[:2] for case in cases if not case[2]],
    )
