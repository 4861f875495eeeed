"""Tests for reading CSV files from disk with per-file headers, and for lossless staging."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from loanrisk.functions.csv_text import normal_name
from loanrisk.sources.csv_files import (
    CsvFolder,
    MissingColumnsError,
    read_staging,
    write_staging,
)
from loanrisk.sources.csv_scan import scan_records
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    setting,
    collect_column_values,
    write_csv,
)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = write_csv(
        tmp_path,
        a=["\ufeffgrade,Loan Amnt", "A,1", "", "   ", "B", " ,", "C,3,surplus"],
        b=[
            ',"note, long",LOAN_AMNT,grade\r',
            '0,"two\nlines ""quoted""",4,D\r',
            "1,x,NA,back\\\r",
        ],
        c=["grade,other", '" E ",5'],
    )
    files = CsvFolder(input_dir).read(spark).renamed(normal_name)
    assert collect_rows(
        files.select(["grade", "loan_amnt", "note,_long"]).orderBy("row_id")
    ) == [
        (1, 1, "A", "1", None),
        (2, 1, "B", None, None),
        (3, 1, " ", None, None),
        (4, 1, "C", "3", None),
        (5, 2, "D", "4", 'two\nlines "quoted"'),
        (6, 2, "back\\", None, "x"),
        (7, 3, " E ", None, None),
    ]
    with pytest.raises(MissingColumnsError, match="c.csv lacks the columns loan_amnt"):
        files.require(["grade", "loan_amnt"])


# Deliberately malformed or edge-case files, as name -> (content, expected records).
EDGE_CASE_FILES = {
    "unclosed": (
        'a,b\n1,"w\n2,x\n3,"y"\n"4',
        [["1", '"w'], ["2", "x"], ["3", "y"], ['"4', None]],
    ),
    "line_ends": (
        'a,b\r\n1,x\n2,"y\r\nz"\r\n3,w\n',
        [["1", "x"], ["2", "y\r\nz"], ["3", "w"]],
    ),
    "returns": ('a,b,c\r1,"x\ry"\r2,z\r', [["1", "x\ry"], ["2", "z"]]),
    "tab": ("a,b\n1,x\n\t\n  \n2,y\n", [["1", "x"], ["\t", None], ["2", "y"]]),
    "empty": ("", []),
    "header [1] 100%": ('\n"long\nname",b,a\n1,x,y\n', [["y", "x"]]),
}


def parse_records_sequentially(text: str) -> list[str]:
    """Split CSV text into non-blank records in one sequential pass, as a reference parser."""
    field_pattern = r'(?>"(?:[^"]|"")*+"(?=[,\r\n])|[^,\r\n]*)'
    records = re.findall(rf"({field_pattern}(?:,{field_pattern})*)[\r\n]", f"{text}\n")
    return [record for record in records if record.strip(" ")]


@pytest.mark.parametrize(
    "other", [None, "a,b\n" + '1,"x\ny"\n' * 500], ids=["alone", "beside"]
)
def test_edge_case_files_parse_identically_with_or_without_a_larger_file(
    spark, tmp_path, other
):
    for name, (text, _) in EDGE_CASE_FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    if other:
        (tmp_path / "neighbour").write_text(other)
    files = CsvFolder(str(tmp_path)).read(spark)
    actual = {name: [] for name in collect_column_values(files.headers, "file_name")}
    for row in (
        files.with_file_names(files.select(["a", "b"])).orderBy("row_id").collect()
    ):
        actual[row.file_name].append([row.a, row.b])
    actual.pop("neighbour", None)
    assert actual == {name: records for name, (_, records) in EDGE_CASE_FILES.items()}


@pytest.mark.parametrize("block_bytes", [23, 1 << 20])
def test_records_are_independent_of_input_split_size(spark, tmp_path, block_bytes):
    rng = random.Random(5)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "é",
        ',"',
        '",',
        '\n"',
        '"\n',
    ]
    fragments.append("x\n\n" * 9)
    texts = ["".join(rng.choices(fragments, k=35)) for _ in range(24)]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:02d}.csv").write_bytes(text.encode())
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", block_bytes),
        setting(spark, "spark.sql.files.maxPartitionNum", 8),
    ):
        headers_df, records_df = scan_records(spark, str(tmp_path))
    expected = [parse_records_sequentially(text) for text in texts]
    assert collect_column_values(headers_df, "header", "file_id") == [
        next(iter(records), None) for records in expected
    ]
    data_rows = [
        (file_id, line)
        for file_id, records in enumerate(expected, 1)
        for line in records[1:]
    ]
    assert sorted(collect_rows(records_df)) == [
        (row_id, *row) for row_id, row in enumerate(data_rows, 1)
    ]


def test_large_file_of_single_line_records_is_split_and_preserves_order(
    spark, tmp_path
):
    lines = [f"{i},padding" for i in range(1, 3001)]
    lines[10], lines[2950] = '11,5" disk', '2951,"two\nlines"'
    input_dir = write_csv(
        tmp_path, a=["n,text", *lines[:2900], "  "], b=["n,text", *lines[2900:]]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 5000):
        rows = collect_rows(
            CsvFolder(input_dir).read(spark).select(["n"]), "row_id", "n"
        )
        _, records_df = scan_records(spark, input_dir)
        assert (
            max(
                collect_column_values(
                    records_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            < 500
        )
    assert sorted(rows) == [(i, str(i)) for i in range(1, 3001)]


def test_large_file_is_not_split_at_quoted_newlines(spark, tmp_path):
    lines = [*["1,padding"] * 2000, *['2,"' + "3,\n" * 900 + '"'] * 5]
    input_dir = write_csv(tmp_path, a=["n,text", *lines])
    with setting(spark, "spark.sql.files.maxPartitionBytes", 5000):
        df = CsvFolder(input_dir).read(spark).select(["n"])
        assert_same_rows(df.groupBy("n").count(), [("1", 2000), ("2", 5)])
        assert (
            max(
                collect_column_values(
                    df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            < 600
        )


def test_missing_or_empty_directory_raises(spark, tmp_path):
    for input_dir in (f"{tmp_path}/absent", str(tmp_path)):
        with pytest.raises(FileNotFoundError, match="no input"):
            CsvFolder(input_dir).read(spark)


def test_staging_preserves_special_characters_and_overwrites_existing_rows(
    spark, tmp_path
):
    edge_case_chars = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é",
        "\0",
        "\ufeff",
    ]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(edge_case_chars, repeat=n)
    ]
    schema = "opening string, id bigint, closing string"
    rows = [(text, i, text) for i, text in enumerate([*texts, "long " * 50_000, None])]
    for _ in range(2):
        write_staging(
            frame(spark, [*rows, ("", -1, "NA")], schema), f"{tmp_path}/stage"
        )
    expected = [*rows, (None, -1, None)]
    assert_same_rows(read_staging(spark, f"{tmp_path}/stage", schema), expected)
    csv_df = (
        CsvFolder(f"{tmp_path}/stage").read(spark).select(["opening", "id", "closing"])
    )
    assert_same_rows(csv_df.selectExpr("opening", "bigint(id)", "closing"), expected)


def test_tagged_read_preserves_staged_row_and_file_ids(spark, tmp_path):
    rows = [(70, 7, "A"), (31, 3, "B")]
    write_staging(
        frame(spark, rows, "row_id bigint, file_id bigint, grade string"), str(tmp_path)
    )
    files = CsvFolder(str(tmp_path), tagged=True).read(spark)
    assert_same_rows(files.select(["grade"]), rows)
