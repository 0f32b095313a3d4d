"""Row-level transformations from parsed to stored events, shared by batch and streaming jobs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, nullifzero

from shoptrail.functions.events import revenue
from shoptrail.functions.instants import (
    date_parts,
    utc_date,
    utc_hour,
    weekday_name,
    zero_pad,
)
from shoptrail.functions.text import null_if_empty
from shoptrail.schema import EVENT_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS


def enrich_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the event fields, derived UTC date fields and revenue, followed by ``extra_columns``.

    Columns are selected from an explicit allowlist, so raw text and PII cannot leak into a table.
    """
    return events.select(*_table_columns(), *extra_columns)


def fill_defaults(events: DataFrame) -> DataFrame:
    """Replace nulls with empty strings and zeros, for consumers that cannot handle nulls."""
    return events.fillna("", list(TEXT_COLUMNS)).fillna(0, list(NUMBER_COLUMNS))


def clear_defaults(events: DataFrame) -> DataFrame:
    """Convert the default values used by :func:`fill_defaults` back to nulls."""
    text_exprs = {name: null_if_empty(name) for name in TEXT_COLUMNS}
    numeric_exprs = {name: nullifzero(name) for name in NUMBER_COLUMNS}
    return events.withColumns(text_exprs | numeric_exprs)


@cache
def _table_columns() -> tuple[Column, ...]:
    """Build the table's column expressions. Cached because this takes longer than processing a small micro-batch."""
    date = utc_date("event_timestamp")
    return (
        *map(col, EVENT_COLUMNS),
        zero_pad(utc_hour("event_timestamp")).alias("hour"),
        weekday_name(date).alias("day_of_week"),
        date.alias("date"),
        revenue().alias("revenue"),
        *(part.alias(name) for name, part in date_parts(date).items()),
    )
