"""Tests for table storage, monthly partitions, the catalog, the run log and the shared folder."""

from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.queries.folder import create_scratch_database
from loanrisk.session import get_shared_folder
from loanrisk.sources import files, monthly, tables
from loanrisk.sources.run_log import RunLog
from loanrisk.sources.versions import get_current_version, list_superseded_folders
from tests.support import (
    Stopped,
    assert_same_rows,
    frame,
    loan,
    collect_rows,
    collect_column_values,
)


def make_failing_df(spark):
    return spark.range(9, numPartitions=3).where(
        F.assert_true(F.col("id") < 8, "stopped").isNull()
    )


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = f"{tmp_path}/t"
    tables.replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(make_failing_df(spark), table)
    assert collect_column_values(tables.read_table(spark, table), "id") == [0, 1, 2]
    tables.replace_table(spark.range(1), table)
    assert collect_column_values(tables.read_table(spark, table), "id") == [0]
    assert len(list_superseded_folders(spark, table)) == 2


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(make_failing_df(spark), f"{tmp_path}/t")
    with pytest.raises(tables.TableNotFoundError):
        tables.read_table(spark, f"{tmp_path}/t")


def test_replace_rejects_plain_parquet_and_temp_views_before_writing(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/t")
    spark.range(4).createOrReplaceTempView("passing")
    for table in (f"{tmp_path}/t", str(next(tmp_path.glob("t/*.parquet"))), "passing"):
        with pytest.raises(tables.TableNotReplaceableError):
            tables.replace_table(make_failing_df(spark), table)
    assert not (tmp_path / "t" / "_versions").exists()


def test_catalog_table_replacement_is_visible_to_other_sessions(spark):
    table = f"{create_scratch_database(spark)}.t"
    reader_session = spark.newSession()
    spark.range(4).write.saveAsTable(table)
    assert reader_session.table(table).count() == 4
    tables.replace_table(spark.table(table).where("id > 1").toDF("renamed"), table)
    assert collect_column_values(reader_session.table(table), "renamed") == [2, 3]


def test_append_and_replace_apply_in_write_order(spark, tmp_path):
    table = str(tmp_path)
    tables.append_batch(spark.range(2), table, 0)
    tables.replace_table(spark.range(5, 6), table)
    assert collect_column_values(tables.read_table(spark, table), "id") == [5]
    tables.append_batch(spark.range(7, 8), table, 1)
    assert collect_column_values(tables.read_table(spark, table), "id") == [5, 7]


def test_existence_checks_per_read_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_MERGE", 3)
    table, call_counts = str(tmp_path), {}
    for batch_id in range(20):
        for _ in range(2):
            tables.append_batch(
                spark.range(batch_id, batch_id + 1, numPartitions=1), table, batch_id
            )
        if batch_id in (1, 19):
            with patch.object(files, "exists", wraps=files.exists) as exists_spy:
                assert collect_column_values(
                    tables.read_table(spark, table), "id"
                ) == list(range(batch_id + 1))
            call_counts[batch_id] = exists_spy.call_count
    assert call_counts[1] == call_counts[19]
    assert list(get_current_version(spark, table).folders.values()) == [9, 9, 1, 1]
    assert len(list_superseded_folders(spark, table)) == 16


def test_missing_table_reads_as_empty_and_is_not_created(spark, tmp_path):
    for table in (f"{tmp_path}/absent", f"{create_scratch_database(spark)}.absent"):
        df = tables.read_table_or_empty(spark, table, schema.RISK_SCORES)
        assert (df.count(), len(df.columns)) == (0, 10)
        assert tables.find_table(spark, table) is None


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    # Simulate a corrupt Parquet file with arbitrary bytes.
    (tmp_path / "part.parquet").write_bytes(b"this is not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.read_table_or_empty(spark, str(tmp_path), schema.LOANS)


def test_catalog_reads_return_latest_materialization(spark):
    table = f"{create_scratch_database(spark)}.report"
    tables.materialize_query(spark, "SELECT 1 AS first", table)
    assert spark.table(table).first().asDict() == {"first": 1}
    tables.materialize_query(spark, f"SELECT first + 1 AS second FROM {table}", table)
    assert spark.table(table).first().asDict() == {"second": 2}


def test_monthly_overwrite_preserves_other_partitions(spark, tmp_path):
    march, april = date(2021, 3, 1), date(2021, 4, 1)
    loans = [loan(1), loan(2, issue_d=date(2021, 4, 30)), loan(3, issue_d=None)]
    monthly.write_monthly_partitions(frame(spark, loans, schema.LOANS), str(tmp_path))
    april_files = sorted(tmp_path.rglob("issue_month=2021-04-01/*.parquet"))

    updates_df = frame(
        spark,
        [loan(4, issue_d=date(2021, 3, 31)), loan(5, issue_d=april)],
        schema.LOANS,
    )
    monthly.overwrite_monthly_partition(updates_df, str(tmp_path), date(2021, 3, 15))
    exported_df = monthly.read_monthly_partitions(spark, str(tmp_path)).select(
        "id", monthly.PARTITION_COLUMN
    )
    assert_same_rows(exported_df, [(4, march), (2, april), (3, None)])

    assert len(april_files) == 1 and list_superseded_folders(spark, str(tmp_path)) == []

    monthly.overwrite_monthly_partition(updates_df, str(tmp_path), None)
    assert collect_column_values(
        monthly.read_monthly_partitions(spark, str(tmp_path)), "id"
    ) == [2, 4]
    assert sorted(tmp_path.rglob("issue_month=2021-04-01/*.parquet")) == april_files


def test_run_log_is_created_and_append_only(spark, tmp_path):
    now = datetime(2024, 3, 10, 2, 30, 0, 5)
    log = RunLog(spark, f"{tmp_path}/log", clock=lambda: now)
    assert log.read().isEmpty()
    log.append("score", "any text")
    initial_files = set((tmp_path / "log").glob("*.parquet"))
    with pytest.raises(Stopped), log.attempt("train"):
        raise Stopped("out of memory")
    assert sorted(collect_rows(log.read())) == [
        (1, "score", "any text", now, None),
        (2, "train", "STARTED", now, None),
        (3, "train", "FAILED", now, "Stopped: out of memory"),
    ]
    assert initial_files < set((tmp_path / "log").glob("*.parquet"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
