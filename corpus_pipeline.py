"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last return the columns of ``docs``.

    spark-submit corpus_pipeline.py <input directory> <output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import drop_contaminated
from loanrisk.llm.encoding import Vocabulary
from loanrisk.llm.jaccard_join import drop_near_duplicates
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.personal_data import redact_personal_data
from loanrisk.llm.quality_rules import filter_by_rules
from loanrisk.llm.queries import read_corpus_table
from loanrisk.llm.similarity import Similarity
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.session import build_session, checkpoint_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule (including null or empty text) or come from a failing host."""
    return filter_by_rules(repartition_small_scan(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id are dropped."""
    return drop_near_duplicates(
        repartition_small_scan(docs), Similarity(width=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(
        repartition_small_scan(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with tags and recompute ``n_chars``, which is null for null text."""
    return redact_personal_data(repartition_small_scan(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return their pieces; see ``Packing``."""
    return pack_documents(
        repartition_small_scan(docs), Vocabulary.load("word_bpe_49k.json"), end_id=1
    ).pieces


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
