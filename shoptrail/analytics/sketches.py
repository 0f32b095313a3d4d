"""Approximate analytics using bounded-size sketches, for tables where exact distinct counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from shoptrail.functions.events import (
    is_event_type,
    order_value,
    has_timestamp_and_keys,
)
from shoptrail.functions.instants import week_start_date, utc_date, utc_hour, zero_pad
from shoptrail.functions.text import non_empty
from shoptrail.operators.cooccurrence import count_cooccurrences
from shoptrail.operators.frequent import approx_frequent_values
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize

# With 2**15 entries, a distinct count has a standard error below 0.6%.
_SKETCH_LG_ENTRIES = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_COLUMNS = ("user_id", "session_id", "page_url", "product_id")


def approx_unique_users(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per device, browser, country and hour. Only sketches are shuffled."""
    dimensions = events.select(
        "user_id",
        "device_type",
        "browser",
        "country",
        zero_pad(utc_hour("event_timestamp")).alias("hour"),
    )
    return (
        dimensions.unpivot("user_id", None, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(_user_sketch()).alias("approx_users"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user IDs per ``event_date``. Each sketch is at most about 16 KB."""
    return (
        events.filter(has_timestamp_and_keys("user_id"))
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(_user_sketch().alias("sketch"))
    )


def user_sketch_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall by merging :func:`daily_user_sketches` output."""
    event_date = col("event_date")
    periods = sketches.select(
        event_date,
        "sketch",
        event_date.alias("day"),
        week_start_date(event_date).alias("week"),
        trunc(event_date, "month").alias("month"),
        lit(None).cast("date").alias("all"),
    )
    return (
        periods.unpivot(["event_date", "sketch"], None, "grain", "period")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(event_date)).alias("period_start"),
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
        )
        .drop("period")
    )


def approx_order_value_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per product category."""
    quantiles = percentile_approx(
        order_value(), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        events.filter(
            is_event_type(PURCHASE) & (col("product_price") > 0) & (col("quantity") > 0)
        )
        .groupBy("product_category")
        .agg(count("*").alias("purchase_count"), quantiles.alias("quantiles"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
                "pct", "order_value"
            ),
        )
        .select("product_category", "pct", "purchase_count", "order_value")
    )


def approx_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    inverse_support: int = 200,
) -> DataFrame:
    """Find and count the values that make up at least ``1 / inverse_support`` of a column's non-empty values.

    The table is scanned once, and only sketches are shuffled. Counts are overestimated by less than a tenth of the
    threshold, so values within that margin below the threshold may also be returned.
    """
    unpivoted = events.unpivot([], list(columns), "column_name", "hot_value").filter(
        non_empty("hot_value")
    )
    counts = approx_frequent_values(
        unpivoted,
        "column_name",
        "hot_value",
        listed=2 * inverse_support,
        counters=30 * inverse_support,
    )
    return counts.filter(col("approx_count") * inverse_support >= col("total_rows"))


def approx_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of users for each pair of product categories, using theta sketches."""
    audiences = materialize(
        events.filter(non_empty("user_id", "product_category"))
        .groupBy("product_category")
        .agg(theta_sketch_agg("user_id", _SKETCH_LG_ENTRIES).alias("sketch")),
        "audiences",
    )
    categories = audiences.select(lit(0).alias("shop"), "product_category")
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_LG_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        count_cooccurrences(categories, "shop", "product_category")
        .join(audiences.toDF("item_a", "sketch_a"), "item_a")
        .join(audiences.toDF("item_b", "sketch_b"), "item_b")
        .select(
            col("item_a").alias("category_a"),
            col("item_b").alias("category_b"),
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def _user_sketch() -> Column:
    # The sketch ignores empty strings, so prefix every ID to make an empty user ID count like any other.
    return hll_sketch_agg(concat(lit("u"), "user_id"), _SKETCH_LG_ENTRIES)
