"""Daily refresh pipeline: ingest, warehouse, train, score and check, chained via stored outputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.ml.forest import ForestSettings, NoTrainingData
from loanrisk.ml.splits import TRAIN
from loanrisk.plans.checks import run_checks
from loanrisk.plans.dashboards import publish_dashboard, open_portfolio_dashboard
from loanrisk.plans.ingest import load_exports
from loanrisk.plans.modelling import score_portfolio, train_model
from loanrisk.plans.warehouse import FACT, build_warehouse
from loanrisk.schema import FAILED, SUCCESS
from loanrisk.session import create_small_dataframe
from loanrisk.sources.csv_files import CsvSource
from loanrisk.sources.database import Database
from loanrisk.sources.run_log import RunLog
from loanrisk.sources.tables import read_table, replace_table
from loanrisk.sources.versions import get_current_version, publish_once


class StepResult(NamedTuple):
    """A step's result. ``row_count`` is the number of rows written, training rows or violations."""

    row_count: int
    message: str
    status: str = SUCCESS


@dataclass(frozen=True)
class DailyRefresh:
    """Pipeline that refreshes all outputs under ``root`` from CSV exports or typed loans."""

    spark: SparkSession
    source: CsvSource | DataFrame
    root: str
    settings: ForestSettings = ForestSettings()

    @property
    def loan_table(self) -> str:
        """The location of the loan table."""
        return f"{self.root}/fact_loans"

    @property
    def score_table(self) -> str:
        """The location of the risk score table."""
        return f"{self.root}/loan_risk_scores"

    @property
    def model_location(self) -> str:
        """The location of the saved model."""
        return f"{self.root}/model"

    @property
    def log(self) -> RunLog:
        """The run log that records each step's start and result."""
        return RunLog(self.spark, f"{self.root}/run_logs")

    def run(self, run_id: str) -> dict[str, StepResult]:
        """Run the steps in order and return their results, keyed by step name.

        Rerunning with the same ``run_id`` resumes at the first incomplete step. An exception is
        logged and aborts the run, whereas failed quality checks are returned as a step result.
        """
        steps = {
            "ingest": self._ingest,
            "warehouse": self._warehouse,
            "train": self._train,
            "score": self._score,
            "check": self._check,
        }
        results = {}
        for name, step in steps.items():
            state_path = f"{self.root}/runs/{run_id}/{name}"
            version = publish_once(
                self.spark, state_path, partial(self._logged, name, step)
            )
            results[name] = StepResult(**version.notes)
        return results

    def _logged(self, name: str, step: Callable[[], StepResult], _path: str) -> dict:
        with self.log.attempt(name):
            result = step()
        self.log.append(name, result.status, result.message)
        return result._asdict()

    def _ingest(self) -> StepResult:
        if isinstance(self.source, DataFrame):
            return StepResult(
                replace_table(self.source, self.loan_table).count(), "loans copied"
            )
        report = load_exports(self.spark, self.source, self.loan_table)
        return StepResult(report.rows_loaded, str(report))

    def _warehouse(self) -> StepResult:
        warehouse = build_warehouse(
            self.spark, self.loan_table, f"{self.root}/warehouse"
        )
        return StepResult(warehouse.table(FACT).count(), "warehouse rebuilt")

    def _train(self) -> StepResult:
        try:
            holdout = train_model(
                self.spark, self.loan_table, self.model_location, self.settings
            )
        except NoTrainingData:
            return StepResult(0, "nothing to learn from; any earlier model stays")
        return StepResult(
            holdout.examples.where(F.col("split") == TRAIN).count(), "model saved"
        )

    def _score(self) -> StepResult:
        if get_current_version(self.spark, self.model_location) is None:
            empty_scores = create_small_dataframe(
                self.spark, [], f"id bigint, {schema.RISK_SCORES}"
            )
            replace_table(empty_scores, self.score_table)
            return StepResult(0, "no model to score with")
        scores = score_portfolio(
            self.spark, self.model_location, self.loan_table, self.score_table
        )
        return StepResult(scores.count(), "scores saved")

    def _check(self) -> StepResult:
        report = run_checks(self.spark, self.loan_table, self.score_table)
        if report.passed:
            return StepResult(0, "all checks passed")
        return StepResult(
            report.violations, f"failed: {', '.join(report.failed)}", FAILED
        )


def refresh_from_table(
    spark: SparkSession,
    loan_table: str,
    root: str,
    run_id: str,
    database: Database | None = None,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, StepResult]:
    """Run ``DailyRefresh`` on a stored or ``database`` loan table, then publish the dashboard.

    The table needs no primary key and may contain duplicates. It is snapshotted first, so all steps
    see the same rows with the same IDs.
    """
    loans = (
        database.read_table(spark, loan_table)
        if database
        else read_table(spark, loan_table)
    )
    refresh = DailyRefresh(spark, loans, root, settings)
    results = refresh.run(run_id)
    publish_dashboard(
        open_portfolio_dashboard(spark, refresh.loan_table), f"{root}/dashboard"
    )
    return results
