"""Tests that sharding produces balanced shards with contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanrisk.llm import queries
from loanrisk.llm.sharding import shard_documents, shard_records, write_shards
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, collect_rows


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_sizes(rows: list) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row["size"]
    return [sizes[shard] for shard in range(len(sizes))]


def test_skewed_key_is_split_across_shards(spark):
    key = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * F.col("id") % 9973)
    records = spark.range(30_000).withColumns(
        {"key": key, "size": 1 + F.col("id") % 97}
    )
    sharded = shard_records(records, F.col("key"), F.col("id"), F.col("size"), shards=8)
    rows = sharded.orderBy("shard", "slot").collect()
    assert_contiguous_slots(rows)
    assert [(row.key, row.id) for row in rows] == sorted(
        collect_rows(records, "key", "id")
    )
    assert shard_sizes(rows) == pytest.approx(
        [sum(shard_sizes(rows)) / 8] * 8, rel=0.06
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in support.read_sample_rows(medium_dir)
    }
    rows = queries.document_shards(spark, medium_dir).collect()
    assert_same_rows(
        [
            (row.doc_id, row["size"], row.text_crc32, row.law, row.grown_shard)
            for row in rows
        ],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    assert_contiguous_slots(rows)
    assert shard_sizes(rows) == pytest.approx(
        [sum(shard_sizes(rows)) / 8] * 8, rel=0.06
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_parquet_round_trip_preserves_edge_case_rows(spark, tmp_path):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS * 3, [None, *range(1, len(EDGE_CASE_TEXTS))] * 3
    )
    sharded = shard_documents(
        support.with_clashing_columns(docs, "shard", "Size"), shards=4
    )
    support.assert_keeps_clashing_columns(sharded)
    stored = spark.read.parquet(write_shards(sharded, str(tmp_path)))
    assert_contiguous_slots(stored.collect())
    assert_same_rows(stored.select(*docs.columns), docs)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_records_than_shards(spark, count):
    rows = shard_documents(
        make_documents(spark, list("abc"[:count])), shards=8
    ).collect()
    assert (
        len({row.shard for row in rows if 0 <= row.shard < 8 and row.slot == 0})
        == count
    )
