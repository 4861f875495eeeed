"""JSON validation and traffic metrics for risk scoring requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.cells import all_not_null, parse_number
from loanrisk.functions.reshape import make_struct
from loanrisk.operators.scaling import with_column_no_pushdown, deduplicate_stream
from loanrisk.schema import CATEGORIES, FEATURES, MEASURES

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "_"
_FIELDS_DDL = ", ".join(f"{_STRING_PREFIX}{name}: string" for name in FEATURES)
_ENVELOPE_SCHEMA = f"items array<struct<{_FIELDS_DDL}, seal: boolean>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def validate_applications(requests: DataFrame) -> DataFrame:
    """Add ``accepted``, ``errors`` (invalid field names) and the features parsed from ``body``.

    Measures must be finite numbers, quoted or unquoted, and categories must be strings. Ranges and
    allowed values are not checked. If the body is not a JSON object, ``errors`` is ``["body"]``.
    """
    parsed = _with_parsed_fields(requests)
    fields = F.col("_fields")
    raw_values = {name: fields[_STRING_PREFIX + name] for name in FEATURES}
    features = make_struct(
        **{
            name: parse_number(
                F.coalesce(_extract_string_value(raw_values[name]), raw_values[name])
            )
            for name in MEASURES
        },
        **{name: _extract_string_value(raw_values[name]) for name in CATEGORIES},
        is_object=fields.isNotNull(),
    )
    invalid_fields = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in FEATURES])
    )
    return (
        with_column_no_pushdown(parsed, "_features", features)
        .select(*requests.columns, "_features.*")
        .select(
            *requests.columns,
            all_not_null(FEATURES).alias("accepted"),
            F.when(F.col("is_object"), invalid_fields)
            .otherwise(F.array(F.lit("body")))
            .alias("errors"),
            *FEATURES,
        )
    )


def triage_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, keeping ``body`` only on rejected rows for troubleshooting."""
    rejected_body = F.when(~F.col("accepted"), F.col("body"))
    return validate_applications(requests).withColumn("body", rejected_body)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return accepted requests with their features, deduplicating repeated deliveries."""
    validated = validate_applications(requests)
    return validated.where("accepted").drop("body", "accepted", "errors").distinct()


def rejection_reasons(requests: DataFrame) -> DataFrame:
    """Count rejections per caller and invalid field, with their share of the caller's requests."""
    validated = validate_applications(requests).select(
        "request_id", "caller_id", "errors"
    )
    # At most 129 rows per caller: one for each combination of invalid fields.
    outcome_counts = validated.distinct().groupBy("caller_id", "errors").count()
    return (
        outcome_counts.withColumn(
            "sent", F.sum("count").over(Window.partitionBy("caller_id"))
        )
        .withColumn("field", F.explode("errors"))
        .groupBy("caller_id", "field")
        .agg(
            F.sum("count").alias("requests"),
            (F.sum("count") / F.max("sent")).alias("request_share"),
        )
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate request counts and requested amount per hour, deduplicated by ``request_id``."""
    received_at = F.col("received_at")
    # Build from the date and hour, because date_trunc would convert via the session time zone.
    hour_start = received_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(received_at)
    )
    amount = F.when(F.col("accepted"), F.col("loan_amnt"))
    deliveries = validate_applications(requests).select(
        "request_id", hour_start.alias("hour_start"), amount.alias("amount")
    )
    return (
        deduplicate_stream(deliveries, "request_id")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("requests"),
            F.count("amount").alias("accepted"),
            F.count_if(F.isnull("amount")).alias("rejected"),
            F.zeroifnull(F.sum("amount")).alias("requested_amount"),
        )
    )


def _with_parsed_fields(requests: DataFrame) -> DataFrame:
    """Add ``_fields``: the features as strings, or null unless the body is exactly one JSON object.

    ``from_json`` alone is too permissive. It does not distinguish 5 from "5", so every string and
    key is prefixed before parsing. It also ignores trailing content, so the body is wrapped in an
    array and followed by a sentinel. A body cannot spoof the sentinel because its keys are prefixed.
    """
    prefixed_body = F.regexp_replace(
        "body", _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1'
    )
    envelope = F.concat(F.lit('{"items":['), prefixed_body, F.lit(',{"seal":true}]}'))
    parsed = with_column_no_pushdown(
        requests, "_json", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    items = F.col("_json.items")
    is_well_formed = (
        F.isnull("_json.damaged") & (F.size(items) == 2) & F.get(items, 1)["seal"]
    )
    return parsed.withColumn("_fields", F.when(is_well_formed, F.get(items, 0)))


def _extract_string_value(raw_value: Column) -> Column:
    """Return a JSON string value without its prefix, or null for any other JSON type."""
    return F.when(raw_value.startswith(_STRING_PREFIX), F.substr(raw_value, F.lit(2)))
