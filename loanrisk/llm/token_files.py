"""Read and write token ids as flat binary files that a trainer can memory-map.

The documents are range-partitioned by id, and each partition is written as a *part*: three
headerless files of little-endian integers:

- ``<part>.tokens``: all token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<part>.offsets``: each document's start offset in that file, plus the end offset, as uint64;
- ``<part>.docs``: each document's id, as int64.

The Parquet table ``index`` lists the parts. Its ``base`` is the prefix sum of their token counts,
so a document starts at ``base + offset`` in the corpus. Each task attempt writes to a unique name
and only indexed parts are read, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.arrays import to_binary
from loanrisk.llm.encoding import ENCODING_BATCH_BYTES, Vocabulary
from loanrisk.llm.frames import batch_by_bytes
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.session import ship_library, checkpoint_to_parquet
from loanrisk.sources import files
from loanrisk.sources.versions import get_current_version, publish

_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, location: str
) -> str:
    """Encode and write documents in ascending ``doc_id`` order, and return the output directory.

    Existing files at ``location`` are replaced atomically. Each document ends with ``end_id``,
    which is the only token for null or empty text. Rows with a null id are dropped; rows with
    duplicate ids are all written, ordered by text hash. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    dtype = vocabulary.id_type(end_id)
    ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    sorted_df = docs.orderBy("doc_id", F.xxhash64("text"))

    def write_version(output_dir: str) -> dict:
        write_part = partial(
            _write_part,
            files.qualify_path(spark, output_dir),
            vocabulary,
            end_id,
            dtype,
        )
        parts_df = sorted_df.mapInArrow(
            write_part, "part string, n_docs long, n_tokens long"
        )
        parts_df = checkpoint_to_parquet(parts_df, "token-parts")
        index_df = (
            sort_within_groups(parts_df, ["part"])
            .running_sum("base", F.col("n_tokens"))
            .frame()
        )
        index_df.withColumn("base", F.col("base") - F.col("n_tokens")).write.parquet(
            f"{output_dir}/index"
        )
        return {"dtype": dtype.str, "end_id": end_id, "n_parts": parts_df.count()}

    return publish(spark, location, write_version).path


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and raw ``ids``."""
    version = get_current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"There are no token files at {location}")
    ship_library(spark)
    index_df = spark.read.parquet(f"{version.path}/index").repartition(
        version.notes["n_parts"] or 1
    )
    read_parts = partial(
        _read_parts, files.qualify_path(spark, version.path), version.notes["dtype"]
    )
    return index_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    output_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    part_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex[:8]}"
    file_system, path = files.resolve_arrow_file_system(output_dir)
    file_system.create_dir(path)
    n_docs = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}/{part_name}.tokens") as tokens_file,
        file_system.open_output_stream(f"{path}/{part_name}.offsets") as offsets_file,
        file_system.open_output_stream(f"{path}/{part_name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            docs_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs += len(batch)
            for batch_slice in batch_by_bytes(batch["text"], ENCODING_BATCH_BYTES):
                token_ids, offsets = vocabulary.ids(
                    batch["text"][batch_slice], end_id, dtype
                )
                tokens_file.write(token_ids)
                offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(token_ids)
    yield pa.record_batch(
        {"part": [part_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_parts(
    input_dir: str, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = files.resolve_arrow_file_system(input_dir)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part_path = f"{path}/{entry['part']}"
        n_docs = entry["n_docs"]
        doc_ids = _read_integers(file_system, f"{part_path}.docs", "<i8", 0, n_docs)
        offsets = _read_integers(
            file_system, f"{part_path}.offsets", "<u8", 0, n_docs + 1
        ).astype(np.int64)
        start = 0
        while start < n_docs:
            end = min(
                n_docs, int(np.searchsorted(offsets, offsets[start] + _TOKENS_PER_READ))
            )
            bounds = offsets[start : end + 1]
            token_ids = _read_integers(
                file_system,
                f"{part_path}.tokens",
                dtype,
                bounds[0],
                bounds[-1] - bounds[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": entry["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(token_ids, bounds - bounds[0]),
                }
            )
            start = end


def _read_integers(
    file_system: fs.FileSystem, path: str, dtype: str, start: int, count: int
) -> np.ndarray:
    """Read a slice of a flat file, using a memory map if local and a range read otherwise."""
    item_size = np.dtype(dtype).itemsize
    if isinstance(file_system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r", int(start) * item_size, (int(count),))
    with file_system.open_input_file(path) as file:
        return np.frombuffer(file.read_at(count * item_size, start * item_size), dtype)
