"""Queries that run each corpus operator with production settings on a directory of tables.

Every query takes ``(spark, data_dir)``. Large operator outputs, such as token ids, are reported as
checksums.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import flag_contamination
from loanrisk.llm.encoding import Vocabulary
from loanrisk.llm.jaccard_join import jaccard_join
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.personal_data import KINDS, find_personal_data
from loanrisk.llm.quality_classifier import classify_quality
from loanrisk.llm.quality_rules import evaluate_documents
from loanrisk.llm.sharding import shard_documents
from loanrisk.llm.similarity import Similarity
from loanrisk.llm.site_templates import extract_main_text
from loanrisk.llm.token_counts import count_tokens
from loanrisk.llm.token_files import read_token_files, write_token_files
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.session import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 85% Jaccard similarity on four-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), Similarity(width=4, percent=85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document. The per-kind counts and digest exclude obfuscated spans."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a 1,024-token context length."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), Vocabulary.load("byte_bpe_50k.json")
    )
    over_limit = (F.col("n_tokens") > 1024).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with classifiers co-trained on the labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    _, scores = classify_quality(_read_documents(spark, data_dir), labels)
    return scores


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    packing = pack_documents(_read_documents(spark, data_dir), vocabulary, end_id=1)
    checksum = ids_crc32(F.col("ids"), packing.dtype).alias("ids_crc32")
    return packing.pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, and whether it and its host pass the rules."""
    return evaluate_documents(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = flag_contamination(_read_documents(spark, data_dir), benchmark)
    return flagged_df.select("doc_id", "contaminated", "n_items", "min_distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and token checksum."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    end_id = 2
    location = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, end_id, location
    )
    checksum = ids_crc32(F.col("ids"), vocabulary.id_type(end_id)).alias("ids_crc32")
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", checksum
    )


def ids_crc32(token_ids: Column, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of raw token ids of any width, cast to little-endian uint32."""

    def compute_checksums(rows: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(row.as_buffer(), dtype).astype("<u4") for row in rows
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return F.arrow_udf(compute_checksums, "long")(token_ids)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
