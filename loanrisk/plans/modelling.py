"""Train the loan default model and use it to score loans and applications."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.csv_text import is_blank
from loanrisk.ml.calibration import fit_calibration, with_calibrated_probability
from loanrisk.ml.features import filter_complete_loans
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.ml.stress import STANDARD_SCENARIOS, Scenario, stress_by_grade
from loanrisk.ml.validation import Holdout, fit_with_holdout
from loanrisk.operators.applications import triage_requests
from loanrisk.operators.scaling import repartition_small_scan
from loanrisk.operators.scores import with_application_score, with_portfolio_score
from loanrisk.schema import FEATURES
from loanrisk.session import checkpoint
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import read_table, replace_table
from loanrisk.sources.text_files import TextSource, read_numbered_lines

# Key columns that link a result to its request, for table and file input respectively.
REQUEST_KEY = ("request_id",)
LINE_KEY = ("file_name", "line_no")


class RequestResults(NamedTuple):
    """The requests that passed validation, and the rejected ones with their invalid fields."""

    accepted: DataFrame
    rejected: DataFrame


def train_model(
    spark: SparkSession,
    loan_table: str,
    model_location: str,
    settings: ForestSettings = ForestSettings(),
) -> Holdout:
    """Train on 80% of the complete loans and save the model without refitting.

    Use ``report`` on the result to evaluate the model on the 20% holdout set.
    """
    holdout = fit_with_holdout(read_loans(spark, loan_table), settings)
    holdout.model.save(spark, model_location)
    return holdout


def store_calibration(spark: SparkSession, outcome_table: str, table: str) -> DataFrame:
    """Fit the score-to-default-rate calibration on scores with known outcomes, and store it."""
    return replace_table(fit_calibration(read_table(spark, outcome_table)), table)


def score_portfolio(
    spark: SparkSession,
    model_location: str,
    loan_table: str,
    table: str,
    calibration_table: str | None = None,
) -> DataFrame:
    """Score every complete loan with the saved model and overwrite ``table`` with the results.

    If ``calibration_table`` is given, a ``calibrated_probability`` column is added.
    """
    model = DefaultModel.load(spark, model_location)
    loans = filter_complete_loans(read_loans(spark, loan_table)).select("id", *FEATURES)
    scores = with_portfolio_score(model.predict(loans))
    if calibration_table is not None:
        scores = with_calibrated_probability(
            scores, read_table(spark, calibration_table)
        )
    return replace_table(scores, table)


def run_stress_test(
    spark: SparkSession,
    model_location: str,
    loan_table: str,
    scenarios: Mapping[str, Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Rescore the stored loans under each scenario and report by grade. Nothing is written."""
    model = DefaultModel.load(spark, model_location)
    return stress_by_grade(model, read_loans(spark, loan_table), scenarios)


def validate_and_store_requests(
    spark: SparkSession, request_table: str, output: str
) -> RequestResults:
    """Validate requests and overwrite the ``accepted`` and ``rejected`` tables under ``output``."""
    validated = checkpoint(
        triage_requests(repartition_small_scan(read_table(spark, request_table)))
    )
    return RequestResults(
        replace_table(validated.where("accepted"), f"{output}/accepted"),
        replace_table(get_rejected_requests(validated), f"{output}/rejected"),
    )


def score_requests(
    spark: SparkSession, model_location: str, request_table: str, output: str
) -> RequestResults:
    """Score the valid requests and overwrite ``scores`` and ``rejected`` under ``output``."""
    model = DefaultModel.load(spark, model_location)
    return _score_and_store_requests(
        model,
        repartition_small_scan(read_table(spark, request_table)),
        REQUEST_KEY,
        output,
    )


def score_request_files(
    spark: SparkSession, model_location: str, input_dir: str, output: str
) -> RequestResults:
    """Like ``score_requests``, but for JSON Lines files. Results are keyed by file and line."""
    model = DefaultModel.load(spark, model_location)
    return _score_and_store_requests(
        model, read_request_files(spark, input_dir), LINE_KEY, output
    )


def read_request_files(spark: SparkSession, source: TextSource) -> DataFrame:
    """Read each non-blank line as a request ``body``. A malformed line does not affect others."""
    lines = read_numbered_lines(spark, source).where(~is_blank(F.col("line")))
    return lines.withColumnRenamed("line", "body")


def score_valid_requests(
    model: DefaultModel, validated: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the features, probability, score and segment for each accepted request."""
    accepted = validated.where("accepted").select(*key_columns, *FEATURES)
    return with_application_score(model.predict(accepted))


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their bodies and invalid fields."""
    return validated.where("NOT accepted")


def _score_and_store_requests(
    model: DefaultModel, requests: DataFrame, key_columns: Sequence[str], output: str
) -> RequestResults:
    validated = checkpoint(triage_requests(requests))
    return RequestResults(
        replace_table(
            score_valid_requests(model, validated, key_columns), f"{output}/scores"
        ),
        replace_table(get_rejected_requests(validated), f"{output}/rejected"),
    )
