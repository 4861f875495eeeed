"""Read and write Parquet tables.

A ``table`` argument is a location if it contains a slash, and otherwise a name in the session's
catalog, such as ``lending.fact_loans``. A location holds either unversioned Parquet files, which are
read-only, or versions written by ``replace_table`` and ``append_batch``. Readers use the latest.
"""

import logging
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanrisk.session import create_small_dataframe
from loanrisk.sources import files
from loanrisk.sources.versions import get_current_version, publish

logger = logging.getLogger(__name__)

_FOLDERS_PER_MERGE = 16


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""


class TableNotReplaceableError(ValueError):
    """Raised when replacing a table would leave some readers with stale data."""


def is_location(table: str) -> bool:
    """Return whether ``table`` is a path rather than a catalog name."""
    return "/" in table


def find_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Return the table's current rows, or None if it does not exist. Other errors propagate."""
    if not is_location(table):
        return spark.table(table) if spark.catalog.tableExists(table) else None
    if not files.exists(spark, table):
        return None
    version = None if files.is_file(spark, table) else get_current_version(spark, table)
    try:
        return spark.read.parquet(*(version.folders if version else [table]))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the table's current rows, or raise ``TableNotFoundError`` if it does not exist."""
    rows = find_table(spark, table)
    if rows is None:
        raise TableNotFoundError(f"There is no table {table}")
    return rows


def read_table_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
    rows = find_table(spark, table)
    return create_small_dataframe(spark, [], schema) if rows is None else rows


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Atomically replace a table's schema and data, and return the stored rows.

    A catalog name becomes a view of the new version (see ``register_in_catalog``). Raises
    ``TableNotReplaceableError`` before writing if the target holds unversioned files or is a
    temporary view.
    """
    spark = rows.sparkSession
    _require_replaceable(spark, table)
    path = publish(spark, get_storage_location(spark, table), rows.write.parquet).path
    if not is_location(table):
        register_in_catalog(spark, table, path)
    return spark.read.schema(rows.schema).parquet(path)


def register_in_catalog(spark: SparkSession, table: str, folder: str) -> None:
    """Register a Parquet folder as the view ``table``, visible to all sessions sharing the catalog.

    An existing table with that name is renamed as a backup and left for its owner to drop.
    """
    quoted_name = ".".join(_quote_identifier(part) for part in table.split("."))
    if (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).tableType != "VIEW"
    ):
        backup_name = f"{quoted_name[:-1]}_replaced_{uuid.uuid4().hex[:8]}`"
        spark.sql(f"ALTER TABLE {quoted_name} RENAME TO {backup_name}")
        logger.warning("The earlier table %s is kept as %s", quoted_name, backup_name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{_quote_identifier(folder)}"
    )


def append_batch(rows: DataFrame, location: str, batch_id: int) -> None:
    """Atomically append a micro-batch to a table, skipping a replay of the last committed batch.

    Each version lists all of the table's folders, so readers open only one commit marker. Sixteen
    folders with the same batch count are compacted into one to keep that list short.
    """
    spark = rows.sparkSession
    _require_replaceable(spark, location)
    version = get_current_version(spark, location)
    if version and version.notes.get("batch") == batch_id:
        return
    retained, to_compact, batch_count = (
        list(version.folders.items()) if version else [],
        [],
        1,
    )
    tail_size = _FOLDERS_PER_MERGE - 1
    while [count for _, count in retained[-tail_size:]] == [batch_count] * tail_size:
        to_compact += [folder for folder, _ in retained[-tail_size:]]
        retained, batch_count = retained[:-tail_size], batch_count * _FOLDERS_PER_MERGE
    if to_compact:
        rows = rows.union(spark.read.schema(rows.schema).parquet(*to_compact))

    def write_batch(folder: str) -> dict:
        rows.write.parquet(folder)
        manifest = {
            posixpath.basename(path): count
            for path, count in [*retained, (folder, batch_count)]
        }
        return {"batch": batch_id, "folders": manifest}

    publish(spark, location, write_batch)


def materialize_query(spark: SparkSession, query: str, table: str) -> DataFrame:
    """Store the result of a Spark SQL query as ``table``, replacing any existing table."""
    return replace_table(spark.sql(query), table)


def get_storage_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location. Catalog tables are stored under their database folder."""
    if is_location(table):
        return table
    database, _, name = table.rpartition(".")
    folder = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{folder}/{name.lower()}.data"


def _require_replaceable(spark: SparkSession, table: str) -> None:
    if is_location(table):
        if any(
            not name.startswith(("_", "."))
            for name in files.list_child_names(spark, table)
        ):
            raise TableNotReplaceableError(
                f"{table} holds files of another writer; choose a new location"
            )
    elif spark.catalog.tableExists(table) and spark.catalog.getTable(table).isTemporary:
        raise TableNotReplaceableError(
            f"The temporary view {table} would hide the new table"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
