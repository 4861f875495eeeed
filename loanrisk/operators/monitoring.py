"""Reports on the run log. Job names and statuses are free text and are matched exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.schema import FAILED, SUCCESS

LOAD_JOB = "ingest"
DOWNSTREAM_JOBS = ("warehouse", "train", "score")


def summarize_job_health(run_log: DataFrame) -> DataFrame:
    """Summarize each job's outcome counts, latest status and failures since its last success.

    Entries are ordered by timestamp (nulls first), then by id.
    """
    sort_key = F.struct("run_timestamp", "id")
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    last_successes = (
        run_log.where(succeeded)
        .groupBy(F.col("job_name").alias("job"))
        .agg(F.max(sort_key).alias("last_success"))
    )
    is_after_last_success = F.isnull("last_success") | (
        sort_key > F.col("last_success")
    )
    join_condition = F.col("job_name").eqNullSafe(F.col("job"))
    return (
        run_log.join(broadcast_if_small(last_successes), join_condition, "left")
        .groupBy("job_name")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(succeeded).alias("successes"),
            F.count_if(failed).alias("failures"),
            F.max_by("status", sort_key).alias("last_status"),
            F.max("last_success.run_timestamp").alias("last_success_at"),
            F.count_if(failed & is_after_last_success).alias("failures_since_success"),
        )
    )


def compute_refresh_lag(
    run_log: DataFrame, downstream_jobs: Sequence[str] = DOWNSTREAM_JOBS
) -> DataFrame:
    """Compute the lag from each successful load to each downstream job's next successful run.

    Loads and refreshes are sorted together per downstream job, and each load takes the timestamp
    of the next refresh. This avoids joining each load to all later refreshes.
    """
    is_load = F.col("job_name") == LOAD_JOB
    target_jobs = F.when(is_load, F.lit(list(downstream_jobs))).otherwise(
        F.array("job_name")
    )
    successful_runs = (
        run_log.where((F.col("status") == SUCCESS) & F.isnotnull("run_timestamp"))
        .where(F.col("job_name").isin(LOAD_JOB, *downstream_jobs))
        .select(
            "id",
            "job_name",
            "run_timestamp",
            F.explode(target_jobs).alias("downstream_job"),
        )
    )
    return (
        sort_within_groups(
            successful_runs,
            ["run_timestamp", is_load.desc(), "id"],
            within=["downstream_job"],
        )
        .following("refreshed_at", F.when(~is_load, F.col("run_timestamp")))
        .frame()
        .where(is_load)
        .select(
            F.col("id").alias("ingest_id"),
            "downstream_job",
            F.col("run_timestamp").alias("loaded_at"),
            "refreshed_at",
            (F.col("refreshed_at") - F.col("run_timestamp"))
            .cast("bigint")
            .alias("stale_seconds"),
        )
    )
