"""The append-only log of job runs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.schema import FAILED, STARTED
from loanrisk.session import create_small_dataframe
from loanrisk.sources import files


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log's timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunLog:
    """A run log stored as a folder with one Parquet file per entry.

    Each new ID is the maximum stored ID plus one, so concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    clock: Callable[[], datetime] = utc_now

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if nothing has been logged yet."""
        if not files.exists(self.spark, self.location):
            return create_small_dataframe(self.spark, [], schema.RUN_LOGS)
        return self.spark.read.schema(schema.RUN_LOGS).parquet(self.location)

    def append(self, job_name: str, status: str, message: str | None = None) -> None:
        """Append an entry timestamped by ``clock``, creating the log if needed.

        ``status`` is free text.
        """
        entry = self.read().agg(
            (F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"),
            F.lit(job_name).cast("string").alias("job_name"),
            F.lit(status).cast("string").alias("status"),
            F.lit(self.clock().isoformat())
            .cast("timestamp_ntz")
            .alias("run_timestamp"),
            F.lit(message).cast("string").alias("message"),
        )
        entry.write.parquet(self.location, mode="append")

    @contextmanager
    def attempt(self, job_name: str) -> Iterator[None]:
        """Log the start of a job, and its failure if the block raises."""
        self.append(job_name, STARTED)
        try:
            yield
        except Exception as error:
            self.append(job_name, FAILED, f"{type(error).__name__}: {error}")
            raise
