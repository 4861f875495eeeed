"""Shared utilities for streaming jobs: reading a file source and starting checkpointed queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk.session import default_settings, is_local, get_file_listing_settings
from loanrisk.sources import files

_CHECKPOINT = "_checkpoint"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source with its trigger interval and rate limit.

    Attributes:
        path: the directory that fully written files are moved into, or a single file.
        every: the trigger interval, such as ``"30 seconds"``. If unset, the job processes all
            available files and then stops, which suits a scheduled run.
        files_per_batch: the maximum number of files per micro-batch.
    """

    path: str
    every: str | None = None
    files_per_batch: int = 1000

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        path = self.path
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so convert the file path to a glob.
            directory, separator, name = path.rpartition("/")
            path = f"{directory}{separator}{{{name}}}"
        reader = _create_listing_session(spark).readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The default maxFileAge skips files more than a week older than the newest file.
        return _bind_to_session(
            spark, reader.option("maxFileAge", "36500d").load(path, file_format)
        )

    def start(
        self,
        stream: DataFrame,
        output_path: str,
        on_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``on_batch`` on each micro-batch, checkpointing under ``output_path``.

        An unfinished batch is replayed after a restart, so ``on_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        # The query snapshots the session settings when it starts.
        with default_settings(spark, _get_state_store_settings(spark)):
            return writer.start(checkpointLocation=f"{output_path}/{_CHECKPOINT}")

    def start_on_files(
        self,
        spark: SparkSession,
        output_path: str,
        on_files: Callable[[list[str], int], object],
    ) -> StreamingQuery:
        """Like ``start``, but pass each batch's file URLs to ``on_files`` for the job to read."""

        def on_batch(_batch_df: DataFrame, batch_id: int) -> None:
            # Unlike the batch's rows, the source's metadata log also covers empty files.
            log_path = f"{output_path}/{_CHECKPOINT}/sources/0/{batch_id}"
            log_path = (
                log_path if files.exists(spark, log_path) else f"{log_path}.compact"
            )
            entries = spark.read.json(log_path, "path string, batchId bigint")
            entries = entries.where(entries.batchId == batch_id).collect()
            on_files([entry.path for entry in entries], batch_id)

        return self.start(
            self.read(spark, "value string", "text"), output_path, on_batch
        )


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session, applying ``get_file_listing_settings`` as defaults for unset keys.

    A file source lists each batch's files in the session that defined it, not in the query's clone.
    """
    session = spark.newSession()
    settings = get_file_listing_settings(spark) | spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _bind_to_session(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Rebind another session's stream so that its query is registered in ``spark.streams``."""
    view_name = f"feed_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    # Deduplicating arbitrarily late rows keeps every id in state, which is too large for the heap.
    settings = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and AQE cannot coalesce the default 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
