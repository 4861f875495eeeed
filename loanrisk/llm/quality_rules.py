"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is a poor source, even if some of them pass. Raw
failure rates are unreliable for small hosts, so each is shrunk towards a beta prior fitted to all
hosts, and the resulting pass/fail flag is joined back to the documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.frames import (
    join_skewed_lookup,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from loanrisk.llm.hosts import extract_host
from loanrisk.llm.words import Words, is_space
from loanrisk.session import checkpoint_to_parquet

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
# Minimum and maximum prior strength in pseudo-documents, regardless of between-host variance.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality signals and host failure rates."""

    min_words: int = 50
    max_repeated_words_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.6

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeated_words_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether a document fails any rule."""
        n_words = F.col("n_words")
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_duplicate_lines_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(
                *(length * n_words for length in self.mean_word_length)
            )
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Add the ``SIGNALS``, ``base_failed``, ``failed``, ``host_failure_rate`` and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` those duplicating an
    earlier line, and ``n_repeat_words`` the words in trigrams that occur more than once.
    A document is kept if it passes every rule and its host, extracted from ``source_col``, passes.

    A null text has no words and fails. Documents with an unknown source have no host rate and skip
    the host check. All rows are counted, including duplicates and rows without an id.
    """
    result_cols = ("base_failed", "failed", "host_failure_rate", "kept")
    return unwrap_rows(_apply_rules(docs, rules, source_col), *SIGNALS, *result_cols)


def filter_by_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` marks as ``kept``, unchanged."""
    return unwrap_rows(_apply_rules(docs, rules, source_col).where("kept"))


def evaluate_hosts(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, smoothed ``host_failure_rate`` and ``host_kept`` per host.

    Unknown sources are grouped under the empty ``host``, which has no rate and is always kept.
    """
    host_counts = _with_signals(docs, rules, source_col).groupBy("host")
    host_counts = host_counts.agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    )
    host_counts = checkpoint_to_parquet(host_counts, "host-failures")
    is_known = F.col("host") != ""
    alpha, beta = fit_beta_prior(host_counts.where(is_known))
    smoothed_rate = F.when(
        is_known, (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    )
    host_passes = F.coalesce(smoothed_rate <= rules.max_host_failure_rate, F.lit(True))
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_kept": host_passes}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates from per-host ``n_failed`` and ``n_docs``.

    Uses the method of moments, weighting hosts equally so that large hosts do not dominate. The
    expected sampling variance is subtracted first to isolate the between-host variance.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    moments = host_counts.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("n_docs"))
    )
    mean, variance, mean_inverse_n = moments.first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * mean_inverse_n
    strength = (
        bernoulli_var * (1 - mean_inverse_n) / between_host_var - 1
        if between_host_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _apply_rules(docs: DataFrame, rules: QualityRules, source_col: str) -> DataFrame:
    # Recomputing the signals is cheaper than shuffling the texts to join them to stored signals.
    hosts_df = evaluate_hosts(docs, rules, source_col)
    joined_df = join_skewed_lookup(
        _with_signals(docs, rules, source_col),
        hosts_df,
        "host",
        "n_docs",
        spread_by="spread",
    )
    return joined_df.withColumn("kept", F.col("host_kept") & ~F.col("failed"))


def _with_signals(docs: DataFrame, rules: QualityRules, source_col: str) -> DataFrame:
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    wrapped_df = wrap_rows(
        docs,
        host=extract_host(F.col(source_col)),
        spread=F.col("doc_id"),
        signals=signals_udf("text"),
    )
    return wrapped_df.select("row", "host", "spread", "signals.*").withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    is_char_start = words.data & 0xC0 != 0x80
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    columns = [
        words.counts,
        words.count_bytes(is_char_start & ~is_space(words.data)),
        words.count_bytes(_IS_SYMBOL.take(words.data)),
        [len(lines) - len(set(lines)) for lines in lines_by_text],
        words.repeated(_REPEAT_WINDOW),
        [len(lines) for lines in lines_by_text],
    ]
    return pa.StructArray.from_arrays(columns, SIGNALS)
