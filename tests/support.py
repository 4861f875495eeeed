"""Shared helpers for building test data and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanrisk.queries.folder import SCHEMAS, get_table_path
from loanrisk.session import build_session

HEADER = (
    "loan_amnt,term,int_rate,installment,grade,emp_length,home_ownership,annual_inc,issue_d,"
    "loan_status"
)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_spark_session() -> SparkSession:
    """Create a SparkSession that keeps small inputs in multiple partitions to mimic large ones.

    The session time zone observes daylight saving time, which must not affect naive timestamps.
    """
    spark = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            # Disable the JVM's optimising JIT compiler; thousands of tiny jobs don't benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def loan(id: int, **overrides) -> dict:
    defaults = {
        "loan_amnt": 10000.0,
        "term": " 36 months",
        "int_rate": 10.0,
        "installment": 320.0,
        "grade": "A",
        "emp_length": "2 years",
        "home_ownership": "RENT",
        "annual_inc": 50000.0,
        "issue_d": date(2021, 3, 1),
        "loan_status": "Current",
    }
    return {"id": id, **defaults, **overrides}


def make_change_record(
    change_id: int, id: int, day: int, is_deleted: bool = False, **overrides
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2024, 1, day),
        "is_deleted": is_deleted,
    }
    return metadata | loan(id, **overrides)


def make_csv_line(**overrides) -> str:
    """Build a CSV loan record with its fields in ``HEADER`` order."""
    record = loan(0, int_rate="13.5%", issue_d="Mar-2021") | overrides
    return ",".join(str(record[name]) for name in HEADER.split(","))


def write_csv(output_dir: Path, **files: Iterable[str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / f"{name}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(output_dir)


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable, schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all nine tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection.sql(query)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.collect()]


def collect_column_values(
    df: DataFrame, column: str, order_by: str | None = None
) -> list:
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def compute_pairwise_auc(outcomes: Iterable[tuple[int, float]]) -> float | None:
    """Compute exact ROC AUC from (label, probability) rows over all positive-negative pairs."""
    labels, probabilities = map(np.array, zip(*outcomes))
    positives = probabilities[labels == 1]
    negatives = probabilities[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean([np.mean((negatives < p) + (negatives == p) / 2) for p in positives])
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def stop(*_args, **_kwargs):
    raise Stopped


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
