"""A live table of each user's current cart contents.

An add increases the quantity, a removal decreases it (floored at 0), and a purchase clears the cart item. A late
action changes the effect of subsequent ones, so a running balance is not enough. However, a balance floored at 0
equals the maximum suffix sum of its deltas, and only actions after the last purchase affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.operators.hot_keys import with_group_aggregate
from shoptrail.operators.ordered import running_sum, with_running_aggregates
from shoptrail.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART
from shoptrail.sources.live_tables import LiveTable
from shoptrail.streaming.runtime import Schedule, start

_CART_ITEM_KEYS = ["user_id", "product_id"]
_ACTION_COLUMNS = [*_CART_ITEM_KEYS, "event_timestamp", "event_type", "quantity"]


def carts_table(spark: SparkSession, root: str) -> LiveTable:
    """Return the table that :func:`stream_open_carts` maintains under ``root``.

    Its facts are each cart item's last purchase and subsequent actions.
    """
    return LiveTable(
        spark,
        f"{root}/carts",
        _CART_ITEM_KEYS,
        schema="user_id string, product_id string, units bigint, last_change timestamp",
        fact_schema="user_id string, product_id string, event_timestamp timestamp, event_type string, quantity int",
        condense=_actions_since_last_purchase,
        derive=_compute_open_cart_items,
    )


def stream_open_carts(
    events: DataFrame, schedule: Schedule, root: str
) -> StreamingQuery:
    """Maintain the unit count of each product in each user's cart, omitting items with zero units."""
    is_cart_action = is_event_type(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE) & (
        col("quantity") > 0
    )
    actions = events.filter(
        is_cart_action & has_timestamp_and_keys(*_CART_ITEM_KEYS)
    ).select(*_ACTION_COLUMNS)
    return start(actions, schedule, carts_table(events.sparkSession, root).add)


def _actions_since_last_purchase(actions: DataFrame) -> DataFrame:
    """Return each cart item's last purchase and deduplicated later actions. Purchases sort last on timestamp ties."""
    event_time = col("event_timestamp")
    last_purchase_time = col("emptied_at")
    with_last_purchase = with_group_aggregate(
        actions.distinct(),
        _CART_ITEM_KEYS,
        "emptied_at",
        F.max,
        when(is_event_type(PURCHASE), event_time),
        salt_by=event_time,
    )
    is_relevant = (
        last_purchase_time.isNull()
        | (event_time > last_purchase_time)
        | (event_time == last_purchase_time) & is_event_type(PURCHASE)
    )
    return with_last_purchase.filter(is_relevant).select(*_ACTION_COLUMNS)


def _compute_open_cart_items(actions: DataFrame) -> DataFrame:
    """Compute the units per cart item. Adds precede removals on timestamp ties, so tied actions apply as a net delta."""
    quantity_delta = when(is_event_type(ADD_TO_CART), col("quantity")).otherwise(
        -col("quantity")
    )
    changes = _actions_since_last_purchase(actions).filter(~is_event_type(PURCHASE))
    descending_time = -unix_micros("event_timestamp")
    return (
        with_running_aggregates(
            changes,
            _CART_ITEM_KEYS,
            descending_time,
            {"stretch": running_sum(quantity_delta)},
            inclusive=True,
        )
        .groupBy(*_CART_ITEM_KEYS)
        .agg(
            F.max("stretch").alias("units"),
            F.max("event_timestamp").alias("last_change"),
        )
        .filter(col("units") > 0)
    )
