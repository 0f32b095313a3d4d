"""A live table of add-to-cart events and whether each converted to a purchase within the conversion window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.functions.instants import HOUR, micros_between
from shoptrail.operators.ordered import running_min, with_running_aggregates
from shoptrail.schema import ADD_TO_CART, PURCHASE
from shoptrail.sources.live_tables import LiveTable
from shoptrail.streaming.runtime import Schedule, start

_CART_ITEM_KEYS = ["session_id", "product_id"]


def additions_table(spark: SparkSession, root: str, within: int = HOUR) -> LiveTable:
    """Return the table that :func:`stream_cart_conversion` maintains under ``root``.

    Its facts are each cart item's add and purchase history.
    """
    return LiveTable(
        spark,
        f"{root}/additions",
        _CART_ITEM_KEYS,
        schema="session_id string, product_id string, added_at timestamp, purchased_at timestamp, converted boolean",
        fact_schema="session_id string, product_id string, event_timestamp timestamp, added boolean, bought boolean",
        condense=_aggregate_by_timestamp,
        derive=partial(_match_next_purchase, within=within),
    )


def stream_cart_conversion(
    events: DataFrame, schedule: Schedule, root: str, within: int = HOUR
) -> StreamingQuery:
    """Match each cart addition to the session's next purchase of that product, at most ``within`` microseconds later.

    The two events may arrive in either order, with no limit on lateness.
    """
    actions = events.filter(
        has_timestamp_and_keys(*_CART_ITEM_KEYS) & is_event_type(ADD_TO_CART, PURCHASE)
    ).select(
        *_CART_ITEM_KEYS,
        "event_timestamp",
        is_event_type(ADD_TO_CART).alias("added"),
        is_event_type(PURCHASE).alias("bought"),
    )
    return start(
        actions, schedule, additions_table(events.sparkSession, root, within).add
    )


def _aggregate_by_timestamp(actions: DataFrame) -> DataFrame:
    return actions.groupBy(*_CART_ITEM_KEYS, "event_timestamp").agg(
        *(F.max(name).alias(name) for name in ("added", "bought"))
    )


def _match_next_purchase(actions: DataFrame, within: int) -> DataFrame:
    """Backfill the next purchase time along each item's timeline, avoiding a join of additions to purchases."""
    event_time = col("event_timestamp")
    aggregates = {"next_purchase": running_min(when(col("bought"), event_time))}
    purchased_at = when(
        micros_between(event_time, "next_purchase") <= within, col("next_purchase")
    )
    output_columns = {
        "added_at": event_time,
        "purchased_at": purchased_at,
        "converted": purchased_at.isNotNull(),
    }
    timeline = with_running_aggregates(
        _aggregate_by_timestamp(actions),
        _CART_ITEM_KEYS,
        -unix_micros(event_time),
        aggregates,
        inclusive=True,
    )
    return (
        timeline.filter("added")
        .withColumns(output_columns)
        .select(*_CART_ITEM_KEYS, *output_columns)
    )
