"""Standard business reports over enriched events or the stored event table.

Reports do not clean their input: duplicate rows are counted, strings are compared exactly, and null and
the empty string are separate values. Distinct users are counted with a two-phase aggregation keyed by group
and user, which avoids skew from hot users or large groups. Top-N reports break all ties deterministically.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.events import event_sort_order, is_event_type
from shoptrail.functions.instants import WEEKDAYS
from shoptrail.schema import (
    ADD_TO_CART,
    PAGE_VIEW,
    PARTITION_COLUMNS,
    PURCHASE,
    TABLE_COLUMNS,
)

# Maps event type to display label, in funnel order.
FUNNEL_STAGES = {
    PAGE_VIEW: "Page Views",
    ADD_TO_CART: "Add to Cart",
    PURCHASE: "Purchases",
}

_PRODUCT_COLUMNS = ("product_id", "product_name", "product_category")


def total_events(events: DataFrame) -> DataFrame:
    """Count the stored rows, for post-load validation."""
    return events.agg(count("*").alias("total_events"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events per event type, in no particular order."""
    return events.groupBy("event_type").agg(count("*").alias("event_count"))


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events per event type, most frequent first."""
    return event_type_counts(events).orderBy(desc("event_count"))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Compute purchase count, revenue and average order value per day, most recent first."""
    return (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("purchase_count"),
            _total_revenue(),
            avg("revenue").alias("avg_order_value"),
        )
        .orderBy(*map(desc, PARTITION_COLUMNS))
    )


def top_products_by_views(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most viewed products. A renamed product has one row per name."""
    views = events.filter(is_event_type(PAGE_VIEW) & col("product_id").isNotNull())
    view_counts = views.groupBy(*_PRODUCT_COLUMNS).agg(count("*").alias("view_count"))
    return _top_n(view_counts, ["view_count"], _PRODUCT_COLUMNS, limit)


def engagement_by_device(events: DataFrame) -> DataFrame:
    """Compute distinct users, event count and events per user for each device type."""
    return (
        events.groupBy("device_type")
        .agg(_unique_users(), count("*").alias("total_events"))
        .withColumn("events_per_user", try_divide("total_events", "unique_users"))
        .orderBy(desc("unique_users"))
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count distinct users who viewed, added to cart and purchased, in a single scan. Always returns three rows."""
    users_by_type = (
        events.filter(is_event_type(*FUNNEL_STAGES))
        .groupBy("event_type")
        .agg(_unique_users())
    )
    stages = [
        struct(
            lit(label).alias("stage"),
            coalesce(
                F.max(when(is_event_type(event_type), col("unique_users"))), lit(0)
            ).alias("users"),
            lit(order).alias("stage_order"),
        )
        for order, (event_type, label) in enumerate(FUNNEL_STAGES.items(), start=1)
    ]
    return (
        users_by_type.agg(array(*stages).alias("stages"))
        .select(inline("stages"))
        .orderBy("stage_order")
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events and distinct users by UTC hour of day, across all dates."""
    return (
        events.groupBy("hour")
        .agg(count("*").alias("event_count"), _unique_users())
        .orderBy(asc_nulls_last("hour"))
    )


def top_products_by_revenue(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, with purchase count and average price."""
    return _rank_products_by_revenue(
        events, _PRODUCT_COLUMNS, limit, avg("product_price").alias("avg_price")
    )


def top_products_by_revenue_brief(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, grouped by ID and name regardless of category."""
    return _rank_products_by_revenue(events, ("product_id", "product_name"), limit)


def geo_distribution(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the cities with the most distinct users."""
    city_stats = events.groupBy("country", "city").agg(
        _unique_users(), count("*").alias("total_events")
    )
    return _top_n(
        city_stats, ["unique_users", "total_events"], ("country", "city"), limit
    )


def browser_stats(events: DataFrame) -> DataFrame:
    """Compute distinct users, event count and revenue per browser."""
    return (
        events.groupBy("browser")
        .agg(_unique_users(), count("*").alias("total_events"), _total_revenue())
        .orderBy(desc("unique_users"))
    )


def day_of_week_performance(events: DataFrame) -> DataFrame:
    """Compute event count, distinct users, purchases and revenue per day of week, Monday first."""
    return (
        events.groupBy("day_of_week")
        .agg(
            count("*").alias("total_events"),
            _unique_users(),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            _total_revenue(),
        )
        .orderBy(
            array_position(lit(list(WEEKDAYS)), col("day_of_week")).asc_nulls_last()
        )
    )


def category_performance(events: DataFrame) -> DataFrame:
    """Compute viewers, add-to-cart users, purchasers and revenue per product category, highest revenue first.

    Pre-aggregating to one row per category and user avoids Spark's Expand step, which would duplicate each
    row for every distinct count.
    """
    event_type_by_metric = {
        "viewers": PAGE_VIEW,
        "cart_additions": ADD_TO_CART,
        "purchasers": PURCHASE,
    }
    per_user = (
        events.filter(col("product_category").isNotNull())
        .groupBy("product_category", "user_id")
        .agg(
            *(
                F.max(is_event_type(event_type)).alias(name)
                for name, event_type in event_type_by_metric.items()
            ),
            F.sum("revenue").alias("revenue"),
        )
    )
    has_user_id = col("user_id").isNotNull()
    return (
        per_user.groupBy("product_category")
        .agg(
            *(
                count_if(has_user_id & col(name)).alias(name)
                for name in event_type_by_metric
            ),
            _total_revenue(),
        )
        .orderBy(desc("total_revenue"))
    )


def date_partition_lookup(
    events: DataFrame, date: dt.date, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` rows for a date, with all columns. Uses partition pruning on a stored table."""
    return (
        events.filter(_on_date(date))
        .select(*TABLE_COLUMNS)
        .orderBy(*event_sort_order())
        .limit(limit)
    )


def events_on_date(events: DataFrame, date: dt.date) -> DataFrame:
    """Count the events on a date. Uses partition pruning on a stored table."""
    return events.filter(_on_date(date)).agg(count("*").alias("event_count"))


def category_revenue_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Compute event count and revenue per category for a month. Uses partition pruning on a stored table."""
    return (
        events.filter(_in_month(year, month))
        .groupBy("product_category")
        .agg(count("*").alias("events"), _total_revenue())
        .orderBy(desc("total_revenue"))
    )


def event_by_id(events: DataFrame, event_id: str) -> DataFrame:
    """Return all rows with the given event ID, including duplicates."""
    return events.filter(col("event_id") == event_id).select(*TABLE_COLUMNS)


def standard_reports(
    lookup_date: dt.date,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the twelve reports that are published together, keyed by name."""
    return {
        "events_by_type": events_by_type,
        "daily_revenue": daily_revenue,
        "top_products_by_views": top_products_by_views,
        "engagement_by_device": engagement_by_device,
        "conversion_funnel": conversion_funnel,
        "hourly_traffic": hourly_traffic,
        "top_products_by_revenue": top_products_by_revenue,
        "geo_distribution": geo_distribution,
        "browser_stats": browser_stats,
        "day_of_week_performance": day_of_week_performance,
        "date_partition_lookup": lambda events: date_partition_lookup(
            events, lookup_date
        ),
        "category_performance": category_performance,
    }


def _unique_users() -> Column:
    return count_distinct("user_id").alias("unique_users")


def _total_revenue() -> Column:
    return F.sum("revenue").alias("total_revenue")


def _in_month(year: int, month: int) -> Column:
    return (col("year") == f"{year:04}") & (col("month") == f"{month:02}")


def _on_date(date: dt.date) -> Column:
    return _in_month(date.year, date.month) & (col("day") == f"{date.day:02}")


def _top_n(
    df: DataFrame,
    measures: Sequence[Column | str],
    tiebreak_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    return df.orderBy(*map(desc, measures), *map(asc_nulls_last, tiebreak_cols)).limit(
        limit
    )


def _rank_products_by_revenue(
    events: DataFrame, product_cols: Sequence[str], limit: int, *extra_aggs: Column
) -> DataFrame:
    sales = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*product_cols)
        .agg(_total_revenue(), count("*").alias("purchase_count"), *extra_aggs)
    )
    # Round to cents so floating-point summation error does not affect the ranking.
    return _top_n(sales, [F.round("total_revenue", 2)], product_cols, limit)
