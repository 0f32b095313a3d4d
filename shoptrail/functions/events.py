"""Column expressions for event data."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, when

from shoptrail.functions.text import non_empty
from shoptrail.schema import EVENT_COLUMNS, PURCHASE


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``. Null if the type is null."""
    return col("event_type").isin(*event_types)


def has_timestamp_and_keys(*keys: str) -> Column:
    """Check whether the event has a timestamp and a non-empty string in each of ``keys``. Never null."""
    return col("event_timestamp").isNotNull() & non_empty(*keys)


def order_value() -> Column:
    """Return price times quantity, regardless of event type."""
    return col("product_price") * col("quantity")


def revenue() -> Column:
    """Return price times quantity for a purchase (null if either is null), and 0 for any other event."""
    return when(is_event_type(PURCHASE), order_value()).otherwise(0.0)


def event_sort_order() -> list[Column]:
    """Return a deterministic sort order: by timestamp, with all other event columns as tiebreakers."""
    tiebreakers = [name for name in EVENT_COLUMNS if name != "event_timestamp"]
    return [asc_nulls_last(name) for name in ("event_timestamp", *tiebreakers)]
