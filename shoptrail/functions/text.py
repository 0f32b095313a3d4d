"""String and URL expressions. String comparisons are exact unless documented otherwise."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
)

from shoptrail.functions.numbers import as_column


def non_empty(*columns: Column | str) -> Column:
    """Check whether every column is a non-null, non-empty string. Never null."""
    return reduce(
        and_,
        (column.isNotNull() & (column != "") for column in map(as_column, columns)),
    )


def null_if_empty(column: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(column, lit(""))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_search_term(url: Column | str) -> Column:
    """Extract the URL's first ``q`` parameter without decoding it. Null if it is missing or empty."""
    return null_if_empty(regexp_extract(url, r"[?&]q=([^&#]*)", 1))


def normalize_query(query: Column | str) -> Column:
    """Lowercase and trim a search query, and collapse repeated spaces."""
    return regexp_replace(trim(lower(query)), " {2,}", " ")
