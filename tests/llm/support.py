"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanrisk import llm
from loanrisk.queries.definitions import load_sql_definitions
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_BROADCASTS = ("spark.loanrisk.broadcastLimitBytes", 1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "ÉCOLE École école\xa0x \u2003 y\x00z",
    "中文没有空格。😀👩\u200d👩\u200d👧 e\u0301",
    "a  <|endoftext|>  b<|startoftext|>, it's 'll 1,234.5 \r\n\r\n  end. ",
    "x" * 20_000,
]

# Column names that the operators use internally, and names that need quoting.
_CLASHING_COLUMNS = (
    "row",
    "host",
    "range",
    "point",
    "signals",
    "set",
    "node",
    "label",
    "_salt",
    "a.b",
)


def prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo be da fu gi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{edit}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list, ids=None, sources=None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [None] * len(texts)
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("own").alias(name) for name in (*_CLASHING_COLUMNS, *extra_columns)),
    )


def assert_keeps_clashing_columns(result: DataFrame) -> None:
    row = result.first().asDict()
    assert all(row[name] == "own" for name in _CLASHING_COLUMNS)
    assert len(result.columns) == len(row)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_token_ids(name: str, texts: list) -> list[list[int]]:
    """Return the expected token ids by running the tokenizer directly on each full text."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def run_reference_sql(name: str, docs: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.sql(
        load_sql_definitions(Path(llm.__file__).parent / "sql")[name]
    ).fetchall()
