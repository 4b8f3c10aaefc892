"""Column expressions for parsing URLs. An unparseable URL yields a null host instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an optional scheme and userinfo, the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/?#]*\]|[^:/?#\\\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without userinfo, port, or leading and trailing dots."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments without normalizing them."""
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")
