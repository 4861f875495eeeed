"""Unpivot columns into rows in a single scan of the input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each, with a column per field."""
    return F.inline(F.array(*records))


def unpivot_columns(columns: Iterable[str], name_column: str) -> Column:
    """Emit one row per column, with its name in ``name_column`` and its value in ``value``."""
    return explode_records(
        make_struct(**{name_column: F.lit(name), "value": F.col(name)})
        for name in columns
    )
