"""Tests for request payload validation. The malformed payloads are synthetic."""

import json
import math
import random
import re

import pytest

from loanrisk.operators.applications import validate_applications
from loanrisk.schema import FEATURES, MEASURES
from tests.support import frame, loan, collect_rows

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
VALID_PAYLOAD = json.dumps({name: loan(0)[name] for name in FEATURES})


def extend_valid_payload(extra_fields: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {extra_fields}}}"


EXPECTED_ERRORS_BY_PAYLOAD = {
    VALID_PAYLOAD: [],
    f" \n{VALID_PAYLOAD}\t": [],
    extend_valid_payload('"grade": "", "loan_amnt": -5'): [],
    extend_valid_payload('"int_rate": " 1e1 "'): [],
    extend_valid_payload('"extra": {"grade": 1, "grade": 2}, "seal": "x"'): [],
    extend_valid_payload(
        r'"note": "a \"quote\" and a backslash \\", "gr\u0061de": "_B"'
    ): [],
    extend_valid_payload('"loan_amnt": "_5", "term": ["x"]'): ["loan_amnt", "term"],
    '{"grade": 7, ' + VALID_PAYLOAD[1:]: [],
    extend_valid_payload('"grade": 7'): ["grade"],
    extend_valid_payload('"term": null, "loan_amnt": true'): ["loan_amnt", "term"],
    extend_valid_payload('"int_rate": "9%", "annual_inc": "NaN"'): [
        "int_rate",
        "annual_inc",
    ],
    extend_valid_payload('"loan_amnt": 1e400, "installment": [5]'): [
        "loan_amnt",
        "installment",
    ],
    extend_valid_payload('"home_ownership": {"a": 1, "a": 2}'): ["home_ownership"],
    VALID_PAYLOAD.replace('"grade"', '"GRADE"'): ["grade"],
    f'{{"request": {VALID_PAYLOAD}}}': list(FEATURES),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "5",
    '"text"',
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD.replace('"', "'"),
    f"{VALID_PAYLOAD} x",
    f"{VALID_PAYLOAD}]",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f'{VALID_PAYLOAD},{{"seal":"0"}}]',
    f'{VALID_PAYLOAD},{{"seal":true}}]',
    extend_valid_payload('"extra": "unclosed'),
    extend_valid_payload('"extra": NaN'),
    extend_valid_payload('"extra": [1,,2]'),
    extend_valid_payload('"loan_amnt": 012'),
]


@pytest.fixture(scope="module")
def results(spark):
    requests_df = frame(
        spark,
        [(payload,) for payload in [*EXPECTED_ERRORS_BY_PAYLOAD, *MALFORMED_PAYLOADS]],
        "body string",
    )
    return {row.body: row for row in validate_applications(requests_df).collect()}


@pytest.mark.parametrize(
    "body", EXPECTED_ERRORS_BY_PAYLOAD, ids=range(len(EXPECTED_ERRORS_BY_PAYLOAD))
)
def test_invalid_fields_are_reported_in_order_and_set_to_null(results, body):
    result = results[body]
    assert (
        result.errors
        == EXPECTED_ERRORS_BY_PAYLOAD[body]
        == [name for name in FEATURES if result[name] is None]
    )
    assert result.accepted == (not result.errors)


@pytest.mark.parametrize("body", MALFORMED_PAYLOADS, ids=range(len(MALFORMED_PAYLOADS)))
def test_rejects_payload_that_is_not_a_single_json_object(results, body):
    assert results[body][1:] == (False, ["body"], *[None] * len(FEATURES))


def test_numeric_fields_preserve_precision(spark):
    numbers = [
        "0.1",
        "1e-7",
        "123456789.123456789",
        "1.7976931348623157e308",
        "1" + "0" * 45,
    ]
    payloads = [(extend_valid_payload(f'"loan_amnt": {number}'),) for number in numbers]
    parsed_rows = validate_applications(frame(spark, payloads, "body string")).collect()
    assert [row.loan_amnt for row in parsed_rows] == [
        float(number) for number in numbers
    ]
    assert parsed_rows[0].term == " 36 months"


def get_expected_errors(payload: str) -> list[str]:
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid(name, value):
        if name not in MEASURES:
            return isinstance(value, str)
        if isinstance(value, str) and NUMBER_PATTERN.fullmatch(value):
            value = float(value)
        return type(value) in (int, float) and math.isfinite(value)

    try:
        fields = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return ["body"]
    if not isinstance(fields, dict):
        return ["body"]
    return [name for name in FEATURES if not is_valid(name, fields.get(name))]


def test_fuzzed_payload_errors_match_strict_json_parser(spark):
    rng = random.Random(2)
    fragments = [
        *'{}[]",:\\ \n\t0.e-+_/',
        "",
        "",
        "null",
        "true",
        '\\"',
        "\\u00e9",
        '"grade":',
    ]

    def make_fuzzed_payload() -> str:
        payload = extend_valid_payload(
            '"int_rate": "7.5", "extra": {"grade": [1, "a"]}, "term": "x"'
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + rng.randrange(3) :]
            )
        return payload

    requests_df = frame(
        spark, [(make_fuzzed_payload(),) for _ in range(30_000)], "body string"
    )
    for payload, errors in collect_rows(
        validate_applications(requests_df), "body", "errors"
    ):
        assert errors == get_expected_errors(payload), payload
