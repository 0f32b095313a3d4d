"""Revenue summaries for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    grouping_id,
    lit,
    trunc,
    unix_date,
)

from shoptrail.functions.events import is_event_type, order_value, revenue
from shoptrail.functions.instants import month_label, utc_date
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.schema import PURCHASE

CUBE_DIMENSIONS = ("event_month", "product_category", "device_type", "country")


def revenue_cube(events: DataFrame) -> DataFrame:
    """Compute event count, exact distinct users and revenue for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID, a bitmask of the aggregated dimensions: 8 for month, down to 1 for country.
    The cube expands its input 16-fold, so events are pre-aggregated to one row per dimension combination and user.
    """
    per_user = (
        events.withColumn("event_month", month_label(utc_date("event_timestamp")))
        .groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(count("*").alias("events"), F.sum(revenue()).alias("revenue"))
    )
    return (
        per_user.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("events").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "event_count", "unique_users", "revenue")
    )


def revenue_trend(events: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with its 7-day moving average, month-to-date total and 7-day lag.

    Window frames span calendar days rather than rows, so a day without sales counts as 0.
    """
    daily_totals = (
        events.filter(is_event_type(PURCHASE))
        .dropna(subset=["event_timestamp", "product_price", "quantity"])
        .groupBy("product_category", utc_date("event_timestamp").alias("event_date"))
        .agg(F.sum(order_value()).alias("revenue"))
    )
    day_window = Window.partitionBy("product_category").orderBy(unix_date("event_date"))
    month_window = Window.partitionBy(
        "product_category", trunc("event_date", "month")
    ).orderBy("event_date")
    revenue_sum = F.sum("revenue")
    return daily_totals.withColumns(
        {
            "avg_7d": revenue_sum.over(day_window.rangeBetween(-6, 0)) / 7,
            "month_to_date": revenue_sum.over(month_window),
            "week_earlier": coalesce(
                revenue_sum.over(day_window.rangeBetween(-7, -7)), lit(0.0)
            ),
        }
    )
