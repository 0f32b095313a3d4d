"""Expressions over the keys of stored objects, such as ``year=2026/month=01/day=05/name.gz``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    try_make_timestamp_ntz,
    try_url_decode,
    when,
)

from shoptrail.functions.numbers import as_column
from shoptrail.schema import PARTITION_COLUMNS

# The placeholder that Spark writes in the partition path for a null value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def build_partition_path(columns: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """Build a row's Hive-style partition path. Only for values that need no escaping, such as dates and numbers."""
    values = [
        coalesce(col(name).cast("string"), lit(NULL_PARTITION_VALUE))
        for name in columns
    ]
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in zip(columns, values))
    )


def parse_partition_date(key: Column | str) -> Column:
    """Parse the date from a key's innermost date partitions, zero-padded or not. Null if missing or invalid."""
    year, month, day = (
        regexp_extract(key, rf"(?s)\A(?:.*/)?{part}=([0-9]+)(?:/|\z)", 1).try_cast(
            "int"
        )
        for part in PARTITION_COLUMNS
    )
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), midnight.cast("date"))


def url_decode_key(encoded_key: Column | str) -> Column:
    """URL-decode a key. Null if an escape sequence is malformed or the bytes are not valid UTF-8."""
    encoded_key = as_column(encoded_key)
    # The decoder replaces invalid UTF-8 with U+FFFD. Mask any U+FFFD already in the key, so that
    # one in the decoded output indicates a decoding error.
    decoded_masked = try_url_decode(
        regexp_replace(encoded_key, "(?i)%EF%BF%BD|\ufffd", "-")
    )
    is_malformed = encoded_key.rlike("%(?![0-9A-Fa-f]{2})") | decoded_masked.contains(
        "\ufffd"
    )
    return when(~is_malformed, try_url_decode(encoded_key))
