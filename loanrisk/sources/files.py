"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they share Spark's storage access and credentials.
"""

from collections.abc import Sequence
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    return sorted(
        child.rpartition("/")[2] for child in _java_array_to_strings(spark, children)
    )


def scan_text(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of LF-delimited lines and the URLs of its input files."""
    # Split in the JVM, because passing a Python list costs one Py4J round trip per element.
    java_paths = spark._jvm.org.apache.hadoop.util.StringUtils.getStringCollection(
        "\0".join(paths), "\0"
    )
    text_df = spark.read.text(java_paths, lineSep="\n")
    return text_df, _java_array_to_strings(spark, text_df._jdf.inputFiles())


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def resolve_arrow_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a location from ``qualify_path``.

    Intended for Python workers, which cannot use the Hadoop API.
    """
    scheme, _, path = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    # Join in the JVM, because fetching elements individually costs three Py4J round trips each.
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
