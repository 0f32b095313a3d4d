"""Streaming summary tables. Late events update the row for their minute, date or product, regardless of age.

The time-based tables are streaming aggregations whose updated rows are upserted. Rows hold totals rather than
deltas, so writes are idempotent, and each month partition has a bounded row count. The number of products is
unbounded, so the product table is a :class:`~shoptrail.sources.live_tables.LiveTable`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.traffic import events_per_minute
from shoptrail.functions.events import (
    is_event_type,
    order_value,
    has_timestamp_and_keys,
)
from shoptrail.functions.instants import month_label, utc_date
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.text import non_empty
from shoptrail.schema import PURCHASE
from shoptrail.sources.live_tables import LiveTable
from shoptrail.sources.tables import Table
from shoptrail.streaming.runtime import Schedule, start

_PRODUCT_FIELDS = {
    "product_name": "string",
    "product_category": "string",
    "product_price": "double",
}


def minutes_table(spark: SparkSession, root: str) -> Table:
    """Return the output table of :func:`stream_events_per_minute` under ``root``."""
    schema = (
        "minute_start timestamp, event_count bigint, purchases bigint, month string"
    )
    return Table(spark, f"{root}/minutes", schema, ["month"])


def stream_events_per_minute(
    events: DataFrame, schedule: Schedule, root: str
) -> StreamingQuery:
    """Maintain event and purchase counts per minute of event time."""
    minute_counts = events_per_minute(events).withColumn(
        "month", month_label(utc_date("minute_start"))
    )
    return _start_upsert_stream(
        minutes_table(events.sparkSession, root),
        minute_counts,
        ["minute_start"],
        schedule,
    )


def revenue_table(spark: SparkSession, root: str) -> Table:
    """Return the output table of :func:`stream_daily_revenue` under ``root``."""
    schema = (
        "event_date date, product_category string, purchase_count bigint, units bigint, revenue double, "
        "last_arrival timestamp, month string"
    )
    return Table(spark, f"{root}/revenue", schema, ["month"])


def stream_daily_revenue(
    events: DataFrame, schedule: Schedule, root: str
) -> StreamingQuery:
    """Maintain purchase, unit and revenue totals per event date and category."""
    keys = ["event_date", "product_category"]
    daily_totals = (
        events.filter(is_event_type(PURCHASE) & col("event_timestamp").isNotNull())
        .withColumn("event_date", utc_date("event_timestamp"))
        .groupBy(*keys)
        .agg(
            count("*").alias("purchase_count"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(order_value()).alias("revenue"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("month", month_label("event_date"))
    )
    return _start_upsert_stream(
        revenue_table(events.sparkSession, root), daily_totals, keys, schedule
    )


def products_table(spark: SparkSession, root: str) -> LiveTable:
    """Return the output table of :func:`stream_product_upsert` under ``root``. Its facts are timestamped values."""

    def build_schema(type_template: str) -> str:
        fields = ", ".join(
            f"{name} {type_template.format(data_type)}"
            for name, data_type in _PRODUCT_FIELDS.items()
        )
        return f"product_id string, {fields}, first_seen timestamp, last_seen timestamp"

    def get_latest_values(facts: DataFrame) -> DataFrame:
        time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
            "last_seen"
        )
        return facts.groupBy("product_id").agg(
            *(F.max(name).alias(name) for name in _PRODUCT_FIELDS), *time_bounds
        )

    return LiveTable(
        spark,
        f"{root}/products",
        ["product_id"],
        schema=build_schema("{}"),
        fact_schema=build_schema("struct<seen_at: timestamp, value: {}>"),
        condense=get_latest_values,
        derive=lambda facts: get_latest_values(facts).withColumns(
            {name: col(name)["value"] for name in _PRODUCT_FIELDS}
        ),
    )


def stream_product_upsert(
    events: DataFrame, schedule: Schedule, root: str
) -> StreamingQuery:
    """Maintain each product's latest name, category and price, resolving each field independently by event time.

    Empty strings and non-positive prices are ignored. Timestamp ties are broken by taking the greater value.
    """
    event_time = col("event_timestamp")

    def timestamped_value(name: str, is_usable: Column) -> Column:
        return when(
            is_usable, struct(event_time.alias("seen_at"), col(name).alias("value"))
        ).alias(name)

    facts = events.filter(has_timestamp_and_keys("product_id")).select(
        "product_id",
        timestamped_value("product_name", non_empty("product_name")),
        timestamped_value("product_category", non_empty("product_category")),
        timestamped_value("product_price", col("product_price") > 0),
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
    )
    return start(facts, schedule, products_table(events.sparkSession, root).add)


def _start_upsert_stream(
    table: Table, totals: DataFrame, keys: list[str], schedule: Schedule
) -> StreamingQuery:
    # Spark 4.1 fails to read a cached micro-batch that has a sort order. Repartitioning clears the ordering.
    return start(
        totals,
        schedule,
        lambda updates, _: table.upsert(updates.repartition(*keys), keys),
        "update",
    )
