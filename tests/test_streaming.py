"""Tests that streaming output matches batch output across micro-batches, a crash and a restart."""

import json
import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanrisk.ml.forest import ForestSettings
from loanrisk.plans.modelling import score_request_files, score_requests, train_model
from loanrisk.queries.definitions import load_sql_definitions
from loanrisk.queries.folder import load, get_table_path
from loanrisk.sources.csv_files import with_upload_keys
from loanrisk.sources.tables import read_table
from loanrisk.streaming.applications import (
    start_scoring,
    start_scoring_files,
    start_traffic_monitor,
)
from loanrisk.streaming.loans import start_change_checks, start_grade_mart
from loanrisk.streaming.runner import FileStreamSource
from loanrisk.streaming.uploads import start_loading, start_loading_files
from tests.support import (
    HEADER,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    loan,
    collect_rows,
    setting,
    write_csv,
    write_parquet,
)


@dataclass(frozen=True)
class CrashingFeed(FileStreamSource):
    """Stream source that fails after the second micro-batch is written but before it is committed."""

    def start(self, stream, output, on_batch, mode="append"):
        def write_then_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

        return super().start(stream, output, write_then_crash, mode)


def run_with_crash_recovery(table_path: str, work_dir: Path, start_query) -> None:
    """Stream a table in random order as three files, crashing and restarting before the third."""
    arrow_table = pq.read_table(table_path)
    shuffled_indices = random.Random(11).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    input_dir = work_dir / "in"
    input_dir.mkdir()
    for file_index in (0, 1):
        pq.write_table(
            arrow_table.take(shuffled_indices[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query(CrashingFeed(str(input_dir), files_per_batch=1)).awaitTermination()
    pq.write_table(arrow_table.take(shuffled_indices[2::3]), input_dir / "2.parquet")
    start_query(FileStreamSource(str(input_dir), files_per_batch=1)).awaitTermination()


def run_text_files_with_crash_recovery(
    file_contents: dict[str, str], input_dir: Path, start_query
) -> None:
    """Stream two text files in separate micro-batches, crash, then process the rest together."""
    input_dir.mkdir()
    for file_number, (name, text) in enumerate(file_contents.items(), 1):
        (input_dir / name).write_bytes(text.encode())
        if file_number == 2:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(
                    CrashingFeed(str(input_dir), files_per_batch=1)
                ).awaitTermination()
    start_query(FileStreamSource(str(input_dir))).awaitTermination()


@pytest.fixture(scope="module")
def model(spark, odd_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    train_model(
        spark,
        get_table_path(odd_dir, "loans"),
        model_path,
        ForestSettings(trees=5, max_depth=3),
    )
    return model_path


@pytest.mark.parametrize(
    "table, job, definition",
    [
        ("applications", start_traffic_monitor, "application_traffic_stream"),
        ("loans", start_grade_mart, "mart_risk_by_grade_stream"),
        ("loan_changes", start_change_checks, "quality_checks_stream"),
    ],
)
def test_streaming_aggregates_match_sql_definitions(
    spark, odd_dir, tmp_path, table, job, definition
):
    output = f"{tmp_path}/out"
    run_with_crash_recovery(
        get_table_path(odd_dir, table),
        tmp_path,
        lambda source: job(spark, source, output),
    )
    assert_matches_sql(
        read_table(spark, output), odd_dir, load_sql_definitions()[definition]
    )


def test_upload_ingestion_matches_sql_definitions(spark, odd_dir, tmp_path):
    output = f"{tmp_path}/out"
    lines_path = get_table_path(odd_dir, "upload_lines")
    uploads_path = get_table_path(odd_dir, "uploads")
    run_with_crash_recovery(
        uploads_path,
        tmp_path,
        lambda source: start_loading(spark, source, lines_path, output),
    )
    for table, definition in [
        ("loans", "ingest_validated"),
        ("verdicts", "require_columns"),
    ]:
        output_df = read_table(spark, f"{output}/{table}").drop("file_name")
        assert_matches_sql(
            with_upload_keys(output_df), odd_dir, load_sql_definitions()[definition]
        )


def test_ingests_csv_files_from_watched_directory(spark, tmp_path):
    lines = [
        make_csv_line(loan_status="Default") + ',"never closed',
        make_csv_line(),
        make_csv_line(grade="NA"),
    ]
    file_contents = {
        "march [1] 5%.csv": "\r\n".join([HEADER, *lines]),
        "one.csv": f"{HEADER}\n{make_csv_line(int_rate=7)}\n{make_csv_line(loan_amnt='')}",
        "empty.csv": "",
        "bad.csv": f"{HEADER}\n{make_csv_line(int_rate='tbd')}\n",
    }
    output_tables = f"{tmp_path}/loans", f"{tmp_path}/files"
    with setting(spark, "spark.sql.streaming.fileSource.log.compactInterval", 2):
        run_text_files_with_crash_recovery(
            file_contents,
            tmp_path / "in",
            lambda source: start_loading_files(spark, source, *output_tables),
        )
    loans_df, validation_df = (read_table(spark, table) for table in output_tables)
    assert_same_rows(
        loans_df.groupBy("file_name").count(), [("march [1] 5%.csv", 3), ("one.csv", 1)]
    )
    assert_same_rows(
        validation_df.drop("missing_columns"),
        [
            ("march [1] 5%.csv", "accepted", 3, 3, 2, 20000.0, 13.5, 50000.0, 50.0),
            ("one.csv", "accepted", 2, 1, 1, 10000.0, 7.0, 50000.0, 0.0),
            ("empty.csv", "missing_columns", 0, 0, 0, 0.0, None, None, 0.0),
            ("bad.csv", "bad_rate", 1, 0, 0, 0.0, None, None, 0.0),
        ],
    )


def test_task_count_is_bounded_for_many_small_files(spark, tmp_path):
    input_dir = write_csv(
        tmp_path / "in", **{f"f{n}": [HEADER, make_csv_line()] for n in range(600)}
    )
    original_conf = spark.conf.getAll
    tracker = spark.sparkContext.statusTracker()
    query = start_loading_files(
        spark, FileStreamSource(input_dir), f"{tmp_path}/loans", f"{tmp_path}/files"
    )
    assert spark.streams.get(query.id) is not None
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 12
    assert read_table(spark, f"{tmp_path}/loans").count() == 600
    assert spark.conf.getAll == original_conf


def test_batch_and_streaming_file_scoring_match_table_scoring(spark, model, tmp_path):
    bodies = [json.dumps(loan(n, int_rate=n, issue_d=None)) for n in range(1, 30)]
    bodies[3:7] = [bodies[3][:-20], "", "  ", "[]"]
    file_contents = {
        "a.jsonl": "\n".join(bodies),
        "b.jsonl": "\r\n".join([*bodies, ""]),
        "c.jsonl": "",
    }
    input_dir = tmp_path / "in"
    output = f"{tmp_path}/stream"
    run_text_files_with_crash_recovery(
        file_contents,
        input_dir,
        lambda source: start_scoring_files(spark, model, source, output),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        file_results = score_request_files(
            spark, model, str(input_dir), f"{tmp_path}/files"
        )
    requests = [
        (request_id, body) for request_id, body in enumerate(bodies, 1) if body.strip()
    ]
    table = write_parquet(
        tmp_path / "requests.parquet", requests, "request_id long, body string"
    )
    table_results = score_requests(spark, model, table, f"{tmp_path}/table")
    for name, file_result_df, table_result_df in zip(
        ("scores", "rejected"), file_results, table_results
    ):
        assert_same_rows(read_table(spark, f"{output}/{name}"), file_result_df)
        assert_same_rows(
            file_result_df.drop("file_name"), collect_rows(table_result_df) * 2
        )


def test_streaming_application_scoring_matches_batch(spark, model, odd_dir, tmp_path):
    output = f"{tmp_path}/out"
    requests_path = get_table_path(odd_dir, "applications")
    run_with_crash_recovery(
        requests_path,
        tmp_path,
        lambda source: start_scoring(spark, model, source, output),
    )
    batch_results = score_requests(spark, model, requests_path, f"{tmp_path}/batch")
    assert_same_rows(read_table(spark, f"{output}/scores"), batch_results.accepted)
    assert_same_rows(read_table(spark, f"{output}/rejected"), batch_results.rejected)


def test_processing_time_query_stays_active_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    original_conf = spark.conf.getAll
    query = start_grade_mart(
        spark,
        FileStreamSource(get_table_path(odd_dir, "loans"), every="1 second"),
        str(tmp_path),
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not read_table(spark, str(tmp_path)).isEmpty()
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
