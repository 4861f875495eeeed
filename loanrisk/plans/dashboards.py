"""Build the portfolio and score dashboard datasets and publish them as tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.operators import portfolio, scores
from loanrisk.operators.distributions import amount_box_stats
from loanrisk.operators.portfolio import FilterValues
from loanrisk.operators.selections import segment_sort_order
from loanrisk.schema import FEATURES, PROBABILITY
from loanrisk.session import checkpoint, run_concurrently, create_small_dataframe
from loanrisk.sources.loans import read_loans
from loanrisk.sources.tables import (
    TableNotFoundError,
    read_table_or_empty,
    replace_table,
)

logger = logging.getLogger(__name__)

_TOP_SEGMENTS = 20


@dataclass(frozen=True)
class PortfolioDashboard:
    """Dashboard data built from all loans and the subset matching the selected filters."""

    loans: DataFrame
    filtered: DataFrame

    def notice(self) -> str | None:
        """Return the empty-state message if there are no loans, otherwise ``None``."""
        return "no loan data" if self.loans.isEmpty() else None

    def parts(self) -> dict[str, DataFrame]:
        """Return all dashboard datasets, keyed by name. The panels are computed only once."""
        tasks = [self.filter_options, lambda: checkpoint(self.panels()), self.box_stats]
        filter_options, panels, box_stats = run_concurrently(
            self.loans.sparkSession, tasks
        )
        segments = panels.where(F.col("panel") == "segment").drop(
            "panel", "loan_status"
        )
        return {
            "filter_options": filter_options,
            "panels": portfolio.sort_panels(panels),
            "top_segments": segments.orderBy(*segment_sort_order()).limit(
                _TOP_SEGMENTS
            ),
            "box_stats": box_stats,
            "preview": self.preview(),
        }

    def filter_options(self) -> DataFrame:
        """Return the available filter values, regardless of the current selection."""
        return portfolio.filter_options(self.loans)

    def panels(self) -> DataFrame:
        """Return the KPIs and the status, grade and segment panels."""
        return portfolio.build_dashboard_panels(self.filtered)

    def box_stats(self) -> DataFrame:
        """Return box plot statistics of the loan amount per grade."""
        return amount_box_stats(self.filtered)

    def preview(self) -> DataFrame:
        """Return the first 100 filtered loans, ordered by ``id``."""
        return portfolio.preview(self.filtered, "id")


@dataclass(frozen=True)
class ScoreDashboard:
    """Dashboard data built from all scored loans. Portfolio filters do not apply."""

    scored: DataFrame

    def notice(self) -> str | None:
        """Return the empty-state message if there are no scores, otherwise ``None``."""
        return "no scores" if self.scored.isEmpty() else None

    def parts(self) -> dict[str, DataFrame]:
        """Return all dashboard datasets, keyed by name."""
        return {
            "summary": self.summary(),
            "histogram": self.histogram(),
            "preview": self.preview(),
        }

    def summary(self) -> DataFrame:
        """Return the KPIs, overall and per risk segment."""
        return scores.summarize_segments(self.scored)

    def histogram(self) -> DataFrame:
        """Return a risk score histogram with 50 equal-width bins."""
        return scores.compute_score_histogram(self.scored)

    def preview(self) -> DataFrame:
        """Return the first 100 scored loans, ordered by the table's key (its first column)."""
        key = self.scored.columns[0]
        projected = self.scored.select(*dict.fromkeys([key, *FEATURES, PROBABILITY]))
        return portfolio.preview(scores.with_portfolio_score(projected), key)


def open_portfolio_dashboard(
    spark: SparkSession,
    loan_table: str,
    grades: FilterValues = None,
    statuses: FilterValues = None,
) -> PortfolioDashboard:
    """Create the dashboard for a loan table, treating a missing table as empty."""
    try:
        loans = read_loans(spark, loan_table)
    except TableNotFoundError:
        loans = create_small_dataframe(spark, [], schema.LOANS)
    return PortfolioDashboard(loans, portfolio.filter_loans(loans, grades, statuses))


def open_score_dashboard(spark: SparkSession, score_table: str) -> ScoreDashboard:
    """Create the dashboard for a score table, treating a missing table as empty."""
    return ScoreDashboard(read_table_or_empty(spark, score_table, schema.RISK_SCORES))


def publish_dashboard(
    dashboard: PortfolioDashboard | ScoreDashboard, output: str
) -> dict[str, DataFrame]:
    """Overwrite one table per dashboard dataset under ``output`` and return the tables by name.

    An empty dashboard logs a warning and still overwrites the tables to avoid leaving stale data.
    """
    if notice := dashboard.notice():
        logger.warning("%s: %s", output, notice)
    datasets = dashboard.parts()
    writes = [
        partial(replace_table, df, f"{output}/{name}") for name, df in datasets.items()
    ]
    return dict(
        zip(datasets, run_concurrently(datasets["preview"].sparkSession, writes))
    )
