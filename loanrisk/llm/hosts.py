"""Host extraction from page URLs and document source names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(source: Column) -> Column:
    """Return the lowercase host of a URL or bare source name without ``www.``; empty if unknown."""
    return F.coalesce(F.regexp_extract(F.lower(source), _HOST_PATTERN, 1), F.lit(""))
