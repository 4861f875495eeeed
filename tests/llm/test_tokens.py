"""Tests for token counting, packing and storage, using full-text tokenization as the reference."""

import json
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanrisk.llm import encoding, queries
from loanrisk.llm.encoding import Vocabulary
from loanrisk.llm.frames import batch_by_bytes
from loanrisk.llm.hilbert import hilbert_keys
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.token_counts import count_tokens
from loanrisk.llm.token_files import read_token_files, write_token_files
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    prose,
)
from tests.support import assert_same_rows, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXTS = [*EDGE_CASE_TEXTS, prose(1, 30_000), *(prose(n, n) for n in range(30))]

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000.,'sSΣéà1中\u0301\u200b!",
        "'ll",
        "<|endoftext|>",
    ]
)
TRICKY_TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1
)


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def encode_to_id_lists(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    token_ids, offsets = vocabulary.ids(
        pa.array(texts, pa.string()), 7, vocabulary.id_type()
    )
    return [token_ids[start : end - 1].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_splitting_texts_preserves_token_ids(name):
    vocabulary = Vocabulary.load(name)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @given(TRICKY_TEXTS)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_tokenizer(texts):
        assert encode_to_id_lists(vocabulary, texts) == [
            tokenizer.encode(text).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2_000)
    texts = [prose(n, 300) for n in range(4)] * 2
    vocabulary = Vocabulary.load(BYTES)
    assert [
        encode_to_id_lists(vocabulary, [text])[0] for text in texts
    ] == reference_token_ids(BYTES, texts)


def test_texts_are_not_split_when_tokenizer_adds_prefix_space():
    definition = json.loads(Vocabulary.load(BYTES).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One line.\nAnother, too."
    vocabulary = Vocabulary(json.dumps(definition))
    expected = Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert encode_to_id_lists(vocabulary, [text]) == [expected]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["é" * 2, None, "abcd", "x" * 50, "", "ab"])
    assert list(batch_by_bytes(texts, 11)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_count_tokens_handles_edge_cases_and_duplicates(spark):
    docs_df = make_documents(spark, TEXTS * 2, ids=[None, *range(1, len(TEXTS))] * 2)
    counts_df = count_tokens(
        support.with_clashing_columns(docs_df, "N_Tokens"), Vocabulary.load(BYTES)
    )
    lengths = map(len, reference_token_ids(BYTES, TEXTS))
    expected = [
        (text, len((text or "").encode()), n) for text, n in zip(TEXTS, lengths)
    ]
    assert_same_rows(
        collect_rows(counts_df, "text", "n_bytes", "n_tokens"), expected * 2
    )
    support.assert_keeps_clashing_columns(counts_df)


def test_token_count_and_file_queries_match_reference_tokenizer(spark, small_dir):
    docs = sorted(support.read_sample_rows(small_dir), key=lambda doc: doc["doc_id"])
    token_ids = reference_token_ids(BYTES, [doc["text"] for doc in docs])
    offsets = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    assert_same_rows(
        queries.token_counts(spark, small_dir),
        [
            (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
            for doc, ids in zip(docs, token_ids)
        ],
    )
    assert_same_rows(
        queries.token_file_contents(spark, small_dir),
        [
            (doc["doc_id"], offset, len(ids) + 1, crc32([*ids, 2]))
            for doc, ids, offset in zip(docs, token_ids, offsets)
        ],
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_without_spark(spark, tmp_path, end_id, dtype):
    output_path = str(tmp_path / "token files")
    doc_ids = [None, len(TEXTS) - 1, *range(len(TEXTS))]
    docs_df = support.with_clashing_columns(
        make_documents(spark, ["no id", TEXTS[-1], *TEXTS], doc_ids)
    )
    token_dir = Path(
        write_token_files(docs_df, Vocabulary.load(BYTES), end_id, output_path)
    )
    expected = [
        [*ids, end_id] for ids in reference_token_ids(BYTES, [*TEXTS, TEXTS[-1]])
    ]

    actual = []
    for part_file in sorted(token_dir.glob("*.tokens")):
        ids, offsets = np.memmap(part_file, dtype, "r"), np.fromfile(
            part_file.with_suffix(".offsets"), "<u8"
        )
        actual += [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == expected

    (token_dir / "0000000000-lost.tokens").write_bytes(
        b"left by an attempt that never finished"
    )
    rows = read_token_files(spark, output_path).orderBy("start").collect()
    assert [np.frombuffer(row.ids, dtype).tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = make_documents(spark, [])
    vocabulary = Vocabulary.load(BYTES)
    write_token_files(empty_df, vocabulary, 2, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert count_tokens(empty_df, vocabulary).collect() == []
    assert pack_documents(empty_df, vocabulary, 1).sequences().collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packed_sequences_round_trip_all_documents(spark):
    doc_ids = [None, *range(1, len(TEXTS)), 5]
    docs_df = support.with_clashing_columns(
        make_documents(spark, [*TEXTS, TEXTS[5]], doc_ids)
    )
    packing = pack_documents(docs_df, Vocabulary.load(WORDS), 1, sequence_length=256)
    sequences = packing.sequences(pad_id=9).orderBy("sequence_id").collect()

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {sum(row.lengths) for row in sequences[:-1]} == {256}
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in sequences:
        *pieces, padding = np.split(
            np.frombuffer(row.ids, packing.dtype), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [9] * (256 - sum(row.lengths))
        for doc_id, piece in zip(row.doc_ids, pieces):
            actual[doc_id] += piece.tolist()
    for doc_id, token_ids in zip(
        doc_ids, reference_token_ids(WORDS, [*TEXTS, TEXTS[5]])
    ):
        expected[doc_id] += [*token_ids, 1]
    assert actual == expected


def test_packed_pieces_have_no_gaps_or_overlaps(spark, small_dir):
    docs = support.read_sample_rows(small_dir)
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(WORDS, [doc["text"] for doc in docs]),
        )
    )
    doc_offsets, global_offset = defaultdict(int), 0
    for piece in (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = [*tokens_by_doc[piece.doc_id], 1]
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.offset + piece.length <= 2048
        assert piece.ids_crc32 == crc32(token_ids[piece.start :][: piece.length])
        doc_offsets[piece.doc_id] += piece.length
        global_offset += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in tokens_by_doc.items()
    }


def test_same_topic_documents_are_packed_together(spark):
    texts = [f"{prose(n % 10, 150)} {prose(100 + n, 15)}" for n in range(200)]
    pieces_df = pack_documents(
        make_documents(spark, texts), Vocabulary.load(BYTES), 1
    ).pieces
    doc_order = collect_rows(
        pieces_df.where("start = 0").orderBy("sequence_id", "offset"), "doc_id"
    )
    same_topic = [a % 10 == b % 10 for (a,), (b,) in pairwise(doc_order)]
    assert np.mean(same_topic) > 0.6
