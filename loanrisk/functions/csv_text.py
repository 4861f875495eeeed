"""Split raw CSV records and normalise header names, either strictly or leniently.

The same quoting rule applies to files and to tables of records. A field is quoted only if its
closing quote exists and ends the field. Any other quote is treated as a literal, so an unclosed
quote cannot consume subsequent records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The content of a quoted field: non-quote characters and escaped quotes.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# One field and its trailing comma.
_FIELD_PATTERN = rf'("{_QUOTED_CONTENT_PATTERN}"|[^,]*+),'
# Any number of complete fields, followed by one with an unclosed quote at the end of the line.
_UNCLOSED_FIELD_PATTERN = rf'\A(?:(?!"{_QUOTED_CONTENT_PATTERN}"?\z){_FIELD_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}\z'
_OUTER_WHITESPACE_PATTERN = (
    r"\A[\p{IsWhite_Space}\x1c-\x1f]++|[\p{IsWhite_Space}\x1c-\x1f]++\z"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return line.isNull() | (F.trim(line) == "")


def split_raw_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes.

    ``from_csv`` requires a fixed schema, but the column count varies between files.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a field from ``split_raw_fields`` without trimming whitespace."""
    is_quoted = cell.startswith('"') & cell.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}"\z')
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )


def split_line(line: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    return F.transform(split_raw_fields(line), unquoted)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line, read as the start of a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_FIELD_PATTERN)


def closes_quotes(line: Column) -> Column:
    """Check whether a line validly closes a multiline quoted field; null if the field stays open."""
    has_unescaped_quote = line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"'
    )
    return F.when(
        has_unescaped_quote, line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,|\z)')
    )


def split_header(line: Column) -> Column:
    """Split a header line into column names. A blank header returns an empty array."""
    return F.when(is_blank(line), F.array().cast("array<string>")).otherwise(
        split_line(line)
    )


def lower_name(name: Column) -> Column:
    """Lowercase a header name for strict matching."""
    return F.lower(name)


def normal_name(name: Column) -> Column:
    """Normalise a header name for lenient matching: ``' Loan Amnt '`` becomes ``'loan_amnt'``."""
    trimmed = F.regexp_replace(F.lower(name), _OUTER_WHITESPACE_PATTERN, "")
    return F.replace(trimmed, F.lit(" "), F.lit("_"))
