"""End-to-end corpus pipeline tests, with one case per stage. The email address is synthetic."""

import numpy as np

import corpus_pipeline
from loanrisk.session import checkpoint_to_parquet
from tests.llm import support
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    reference_token_ids,
    prose,
)
from tests.support import collect_rows, collect_column_values, write_parquet

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_item = prose(50, 30)
    write_parquet(
        tmp_path / "benchmark.parquet", [(1, benchmark_item), (2, None)], ITEMS_SCHEMA
    )
    rows = [
        (1, prose(1, 200)),
        (1, prose(1, 200)),
        (2, apply_random_edits(prose(1, 200), 2, 0)),
        (3, f"{prose(3)} {apply_random_edits(benchmark_item, 3, 0).upper()}"),
        (4, f"{prose(4)} jo [at] example [dot] org"),
        (5, prose(5, 20_000)),
        (6, "spam and eggs " * 40),
        (None, prose(7)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    ids, texts = zip(*rows)
    docs = support.with_clashing_columns(
        make_documents(spark, texts, ids), "kept", "spans", "n_items"
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        ids_by_stage.append(collect_column_values(docs, "doc_id"))
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5],
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
    ]
    redacted = f"{prose(4)} [EMAIL]"
    assert collect_rows(docs.where("doc_id = 4"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]

    segments = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    packed = b"".join(
        collect_column_values(segments.where("doc_id = 4"), "ids", "start")
    )
    (expected,) = reference_token_ids("word_bpe_49k.json", [redacted])
    assert np.frombuffer(packed, "<u2").tolist() == [*expected, 1]


def test_most_sample_documents_are_packed(spark, small_dir):
    packed_count = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert 0.5 < packed_count / len(support.read_sample_rows(small_dir)) < 0.9


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet(tmp_path / "benchmark.parquet", [], ITEMS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
