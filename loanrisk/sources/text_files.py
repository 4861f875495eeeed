"""Read text files of any size in parallel blocks, tracking each line's source position."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.session import (
    default_settings,
    get_file_listing_settings,
    create_small_dataframe,
    checkpoint_to_parquet,
)
from loanrisk.sources import files
from loanrisk.sources.versions import get_current_folder

# A file or folder path, or a sequence of file URLs as listed by Spark.
TextSource = str | Sequence[str]

_LINE_SETTINGS = {
    # Spark's default open cost of 4 MB per file packs only a few small files into each task.
    "spark.sql.files.openCostInBytes": "64k",
    # The largest files are packed into one task. Split its output so several tasks can parse it.
    "spark.sql.files.maxRecordsPerFile": "50000",
}


def read_lines(spark: SparkSession, source: TextSource) -> tuple[DataFrame, DataFrame]:
    """Return the file listing and the lines, split on LF with carriage returns preserved.

    Each file, even if empty, has a 1-based ``file_id`` in path order, a ``file_name`` and a
    ``file_key``. Each ``line`` has its ``file_key`` and the byte offset of its ``block``.
    """
    if not isinstance(source, str):
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in source]
    elif files.exists(spark, source):
        paths = [get_current_folder(spark, source)]
    else:
        raise FileNotFoundError(f"There is no input at {source}")
    with default_settings(spark, get_file_listing_settings(spark)):
        text_df, urls = files.scan_text(spark, paths)
    file_rows = [
        (file_id, unquote(url.rpartition("/")[2]), url)
        for file_id, url in enumerate(sorted(urls), 1)
    ]
    if not file_rows:
        raise FileNotFoundError(f"There is no input in {source}")
    listing = create_small_dataframe(
        spark, file_rows, "file_id bigint, file_name string, url string"
    )
    return listing.select(
        "file_id", "file_name", _file_key(F.col("url"))
    ), text_df.select(
        _file_key(F.col("_metadata.file_path")),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def checkpoint_lines(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame derived from ``read_lines``, packing many small files per task."""
    with default_settings(df.sparkSession, _LINE_SETTINGS):
        return checkpoint_to_parquet(df, label)


def read_numbered_lines(spark: SparkSession, source: TextSource) -> DataFrame:
    """Read each ``line`` without its line ending, with its ``file_name`` and 1-based ``line_no``.

    Line numbers are derived from the line counts of the preceding blocks to avoid sorting lines.
    """
    listing, lines = read_lines(spark, source)
    lines = checkpoint_lines(
        lines.withColumn("position", F.monotonically_increasing_id()), "lines"
    )
    running_line_count = F.sum("size").over(
        Window.partitionBy("file_key").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_key", "block")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(
            "file_key", "block", (running_line_count - F.col("last")).alias("shift")
        )
        .join(listing, "file_key")
    )
    return lines.join(
        broadcast_if_small(block_offsets), ["file_key", "block"], "left"
    ).select(
        "file_name",
        (F.col("position") + F.col("shift")).alias("line_no"),
        strip_line_ending(F.col("line")).alias("line"),
    )


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing LF, CRLF or CR from a line."""
    return F.rtrim(line, F.lit("\r\n"))


def _file_key(url: Column) -> Column:
    # Normalize before hashing, because Spark reports the same path as both file:/a and file:///a.
    return F.xxhash64(F.replace(url, F.lit(":///"), F.lit(":/"))).alias("file_key")
