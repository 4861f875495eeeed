"""Streaming jobs for loan applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk import schema
from loanrisk.ml.forest import DefaultModel
from loanrisk.operators.applications import hourly_traffic, triage_requests
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.plans.modelling import (
    LINE_KEY,
    REQUEST_KEY,
    read_request_files,
    get_rejected_requests,
    score_valid_requests,
)
from loanrisk.sources.tables import append_batch, replace_table
from loanrisk.streaming.runner import FileStreamSource


def start_scoring(
    spark: SparkSession, model_location: str, source: FileStreamSource, output: str
) -> StreamingQuery:
    """Score applications as they arrive, appending to ``scores`` and ``rejected`` under ``output``.

    The model is loaded once; restart the job to pick up a newer one.
    """
    model = DefaultModel.load(spark, model_location)

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        _score_and_append_batch(
            model, repartition_small_scan(requests), REQUEST_KEY, output, batch_id
        )

    return source.start(source.read(spark, schema.APPLICATIONS), output, score_batch)


def start_scoring_files(
    spark: SparkSession, model_location: str, source: FileStreamSource, output: str
) -> StreamingQuery:
    """Score applications from JSON Lines files as they arrive. See ``start_scoring``."""
    model = DefaultModel.load(spark, model_location)

    def score_files(urls: list[str], batch_id: int) -> None:
        _score_and_append_batch(
            model, read_request_files(spark, urls), LINE_KEY, output, batch_id
        )

    return source.start_on_files(spark, output, score_files)


def start_traffic_monitor(
    spark: SparkSession, source: FileStreamSource, location: str
) -> StreamingQuery:
    """Maintain a table of hourly request counts, rejection counts and requested amounts.

    There is no watermark, so each request is counted once in its event-time hour, even if late.
    """
    traffic = hourly_traffic(source.read(spark, schema.APPLICATIONS))
    return source.start(
        traffic,
        location,
        lambda batch_df, _: replace_table(batch_df, location),
        "complete",
    )


def _score_and_append_batch(
    model: DefaultModel,
    requests: DataFrame,
    key_columns: Sequence[str],
    output: str,
    batch_id: int,
) -> None:
    validated = triage_requests(requests).persist()
    try:
        append_batch(
            score_valid_requests(model, validated, key_columns),
            f"{output}/scores",
            batch_id,
        )
        append_batch(get_rejected_requests(validated), f"{output}/rejected", batch_id)
    finally:
        validated.unpersist()
