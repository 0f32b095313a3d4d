"""Product analytics: ordered funnel, market basket analysis and price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    unix_micros,
    when,
)

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.functions.instants import SECOND
from shoptrail.functions.numbers import ceil_div, floor_div
from shoptrail.functions.text import non_empty
from shoptrail.operators.cooccurrence import count_cooccurrences
from shoptrail.operators.ordered import assign_range_slices, value_runs
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoptrail.sources.scratch import materialize


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count users per product at each ordered stage (view, add to cart, purchase), with the median time to purchase."""
    journeys = materialize(_build_funnel_journeys(events), "journeys")
    stage_counts = journeys.groupBy("product_id").agg(
        count("*").alias("viewers"),
        count_if("added").alias("carters"),
        count("wait").alias("buyers"),
    )
    median_bounds = values_at_ranks(
        journeys,
        ["product_id"],
        "wait",
        lambda total: {"low": ceil_div(total, 2), "high": floor_div(total, 2) + 1},
    )
    median = (col("low") + col("high")) / (2 * SECOND)
    return stage_counts.join(
        median_bounds.select("product_id", median.alias("median_seconds_to_buy")),
        "product_id",
        "left",
    )


def products_bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs purchased in the same session, with confidence and lift. Basket size is not capped."""
    purchases = events.filter(
        is_event_type(PURCHASE) & non_empty("session_id", "product_id")
    )
    basket_items = materialize(
        purchases.select("session_id", "product_id").distinct(), "baskets"
    )
    support_counts = materialize(basket_items.groupBy("product_id").count(), "supports")
    basket_count = basket_items.agg(count_distinct("session_id")).scalar()
    confidence = col("baskets_both") / col("baskets_a")
    return (
        count_cooccurrences(basket_items, "session_id", "product_id")
        .toDF("product_a", "product_b", "baskets_both")
        .join(support_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(support_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (confidence * basket_count / col("baskets_b")).alias("lift"),
        )
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Build each product's price history as validity intervals (SCD Type 2). Timestamp ties use the highest price."""
    observations = (
        events.filter(has_timestamp_and_keys("product_id") & (col("product_price") > 0))
        .groupBy("product_id", "event_timestamp")
        .agg(F.max("product_price").alias("product_price"))
    )
    return value_runs(observations, "product_id", "product_price")


def _build_funnel_journeys(events: DataFrame) -> DataFrame:
    """Return a row per user and viewed product: ``product_id``, ``added`` (to cart) and ``wait`` (time to purchase).

    Each journey's events are split into time slices. A slice's outcome depends only on which of the three funnel
    stages the journey enters it in, so each slice is pre-aggregated to six timestamps covering all three cases.
    """
    journey_keys = ("user_id", "product_id")
    event_micros = col("at")
    funnel_events = events.filter(
        has_timestamp_and_keys(*journey_keys)
        & is_event_type(PAGE_VIEW, ADD_TO_CART, PURCHASE)
    )
    funnel_events = funnel_events.select(
        *journey_keys, "event_type", unix_micros("event_timestamp").alias("at")
    )
    sliced_events = assign_range_slices(
        funnel_events.distinct(), journey_keys, event_micros
    )

    def first_event_time(event_type: str, since_col: str | None = None) -> Column:
        return F.min(
            when(
                is_event_type(event_type) & (event_micros >= col(since_col or "at")),
                event_micros,
            )
        )

    slice_window = Window.partitionBy(*journey_keys, "slice")
    slice_outcomes = (
        sliced_events.withColumns(
            {
                "view": first_event_time(PAGE_VIEW).over(slice_window),
                "add": first_event_time(ADD_TO_CART).over(slice_window),
            }
        )
        .withColumn(
            "add_after_view", first_event_time(ADD_TO_CART, "view").over(slice_window)
        )
        .groupBy(*journey_keys, "slice", "view", "add", "add_after_view")
        .agg(
            first_event_time(PURCHASE).alias("buy"),
            first_event_time(PURCHASE, "add").alias("buy_after_add"),
            first_event_time(PURCHASE, "add_after_view").alias("buy_after_both"),
        )
    )

    def earliest_since(since_col: str, *candidate_cols: str) -> Column:
        return F.min(
            least(
                *(
                    when(col(name) >= col(since_col), col(name))
                    for name in candidate_cols
                )
            )
        )

    journey_window = Window.partitionBy(*journey_keys)
    return (
        slice_outcomes.withColumn("viewed_at", F.min("view").over(journey_window))
        .filter(col("viewed_at").isNotNull())
        .withColumn(
            "added_at",
            earliest_since("viewed_at", "add", "add_after_view").over(journey_window),
        )
        .groupBy(*journey_keys, "viewed_at", "added_at")
        .agg(
            earliest_since("added_at", "buy", "buy_after_add", "buy_after_both").alias(
                "bought_at"
            )
        )
        .selectExpr(
            "product_id",
            "added_at IS NOT NULL AS added",
            "bought_at - viewed_at AS wait",
        )
    )
