"""Tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanrisk.functions import cells, csv_text, ratios, risk
from tests.support import frame, collect_rows


def apply_column_function(spark, function, values, data_type="string"):
    input_df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in input_df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_missing_tokens_require_exact_case_sensitive_match(spark):
    unchanged = {text: text for text in ["na", " NA", "none", "NONE", " ", "N/A "]}
    assert_maps(
        spark,
        cells.null_if_missing,
        dict.fromkeys([*cells.MISSING_TOKENS, None]) | unchanged,
    )


def test_parse_number_accepts_only_decimal_literals(spark):
    valid = {"1e4": 1e4, "+7500": 7500, "9000.": 9000, ".99": 0.99, "012": 12}
    valid["  -2.5E-1 "] = -0.25
    invalid = [
        "12,500",
        "$8000",
        "12d",
        "7f",
        "0x1F",
        "inf",
        "NaN",
        "1e999",
        ".",
        "1e",
        "9 500",
    ]
    invalid += ["１２", "\t5", "5\n", "", None]
    assert_maps(spark, cells.parse_number, valid | dict.fromkeys(invalid))


def test_parse_exact_number_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        "0.00000000005": Decimal("1e-10"),
        "-0.00000000005": Decimal("-1e-10"),
        "0.000000000049": 0,
        " 1.5e3 ": 1500,
        "9" * 28: Decimal("9" * 28),
        "0." + "3" * 60: Decimal("0.3333333333"),
        "0" * 50 + "7": 7,
        "1e-999999999": 0,
        "0e999": 0,
        "1e28": None,
        "12d": None,
    }
    assert_maps(spark, cells.parse_exact_number, expected)


def test_parse_date_requires_valid_date_and_exact_format(spark):
    valid = {"2020-02-29": date(2020, 2, 29), "Dec-2015": date(2015, 12, 1)}
    invalid = [
        "2021-02-29",
        "2021-3-5",
        "2021-03",
        " 2021-03-15",
        "2021-03-15T10:00",
        "0000-01-01",
    ]
    invalid += [
        "dec-2015",
        "DEC-2015",
        "December-2015",
        "Dec-15",
        "Foo-2015",
        "soon",
        None,
    ]
    assert_maps(spark, cells.parse_date, valid | dict.fromkeys(invalid))


def test_header_normalization_and_splitting(spark):
    expected = {
        " Loan Amnt\t": "loan_amnt",
        "Job  Title": "job__title",
        "\u00a0MÉTIER": "métier",
    }
    assert_maps(
        spark,
        csv_text.normal_name,
        expected | {name: name for name in expected.values()},
    )
    assert_maps(spark, csv_text.lower_name, {" Loan Amnt ": " loan amnt "})
    assert_maps(
        spark, csv_text.split_header, {None: [], "": [], "  ": [], ",": ["", ""]}
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a ,"\\\n\ré🙂', max_size=6), min_size=1), min_size=20)
)
def test_split_line_roundtrips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        apply_column_function(spark, csv_text.split_line, map(to_csv_line, records))
        == records
    )


def test_split_line_handles_unbalanced_quotes_and_large_fields(spark):
    expected = {
        '5" disk,b': ['5" disk', "b"],
        'a,"open,b': ["a", '"open', "b"],
        '"': ['"'],
    }
    expected['a,"' + 'x""' * 100_000 + '"'] = ["a", 'x"' * 100_000]
    assert_maps(spark, csv_text.split_line, expected)


def test_risk_score_rounding_matches_numpy(spark):
    probabilities = np.linspace(0, 1, 100_001)
    scores = apply_column_function(
        spark, lambda _: risk.risk_score("value"), probabilities.tolist(), "double"
    )
    assert scores == (probabilities * 100).round(2).tolist()


def test_segment_rules_differ_only_at_boundaries(spark):
    low = risk.LOW_RISK
    medium = risk.MEDIUM_RISK
    high = risk.HIGH_RISK
    common_cases = {0.0: low, 19.99: low, 20.01: medium, 50.01: high, 100.0: high}
    common_cases |= {None: None, float("nan"): None}
    assert_maps(
        spark,
        risk.portfolio_segment,
        common_cases | {20.0: low, 50.0: medium},
        "double",
    )
    assert_maps(
        spark,
        risk.application_segment,
        common_cases | {20.0: medium, 50.0: high},
        "double",
    )


def test_rounded_percentage_is_exact_for_ties_and_large_counts(spark):
    counts = [(201, 20000), (2, 3), (0, 5), (0, 0), (10**13, 3 * 10**13)]
    percentage = ratios.rounded_percentage(F.col("part"), F.col("whole"))
    result = frame(spark, counts, "part bigint, whole bigint").select(percentage)
    assert collect_rows(result) == [(1.01,), (66.67,), (0.0,), (None,), (33.33,)]
