"""Data quality metrics for the event table: duplicates, missing values and late-arriving events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from shoptrail.functions.events import is_event_type
from shoptrail.functions.instants import (
    HOUR,
    SECOND,
    floor_timestamp,
    micros_between,
    utc_date,
)
from shoptrail.functions.numbers import ceil_div, sum_or_zero
from shoptrail.functions.text import non_empty
from shoptrail.operators.hot_keys import salted_join
from shoptrail.operators.ordered import running_max, with_running_aggregates
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.schema import EVENT_COLUMNS, PURCHASE
from shoptrail.sources.scratch import materialize

# A minute, ten minutes, an hour, a day and a week.
LATENESS_THRESHOLDS_SECONDS = (60, 600, 3600, 86400, 604800)


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicated event IDs with their number of copies, distinct variants and distinct event dates."""
    variants = (
        events.filter(non_empty("event_id"))
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            count_distinct(utc_date("event_timestamp")).alias("event_dates"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
        .filter(col("copies") > 1)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null, default value (empty string or zero) and distinct counts, and max string length.

    The input is scanned once and aggregated to a count per column and value. Every column is included,
    even if the input is empty.
    """
    unpivoted = df.select(
        posexplode(array(*map(_to_canonical_string, df.schema))).alias(
            "position", "value"
        )
    )
    value_counts = unpivoted.groupBy("position", "value").count()
    placeholder_rows = df.sparkSession.range(
        len(df.columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")

    def has_type(data_type: type) -> Column:
        return col("position").isin(
            [
                i
                for i, field in enumerate(df.schema)
                if isinstance(field.dataType, data_type)
            ]
        )

    value, count = col("value"), col("count")
    is_default = (has_type(StringType) & (value == "")) | (
        has_type(NumericType) & (value == "0")
    )
    profile = (
        value_counts.union(placeholder_rows)
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(when(is_default, count)).alias("default_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(has_type(StringType), length(value))).alias("max_length"),
        )
    )
    return profile.select(
        get(lit(df.columns), "position").alias("column_name"), *profile.columns[1:]
    )


def late_events(
    events: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the events and purchases that a watermark would drop at each lateness threshold, given in seconds.

    An event's lag is how far its timestamp is behind the maximum event time of all earlier arrivals.
    """
    timestamp_counts = (
        events.filter(col("event_timestamp").isNotNull())
        .groupBy("arrived_at", "event_timestamp")
        .agg(
            F.count("*").alias("rows"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    materialized_counts = materialize(timestamp_counts, "instants")
    arrivals = materialized_counts.groupBy("arrived_at").agg(
        F.max("event_timestamp").alias("newest")
    )
    running_aggs = {"watermark": running_max("newest")}
    watermarks = with_running_aggregates(
        arrivals, [], unix_micros("arrived_at"), running_aggs, inclusive=False
    )
    lag = micros_between("event_timestamp", "watermark")
    threshold_metrics = [
        struct(
            lit(threshold).alias("allowed_seconds"),
            sum_or_zero(when(lag > threshold * SECOND, col("rows"))).alias("late_rows"),
            sum_or_zero(when(lag > threshold * SECOND, col("purchases"))).alias(
                "late_purchases"
            ),
        )
        for threshold in thresholds
    ]
    return (
        salted_join(
            materialized_counts, watermarks, ["arrived_at"], salt_by="event_timestamp"
        )
        .agg(array(*threshold_metrics).alias("results"), F.sum("rows").alias("total"))
        .select(inline("results"), "total")
        .withColumn("late_share", col("late_rows") / col("total"))
        .drop("total")
    )


def delivery_freshness(events: DataFrame) -> DataFrame:
    """Compute the mean, maximum and exact p95 lag from event time to arrival, per arrival hour."""
    lags = events.filter(col("event_timestamp").isNotNull()).withColumns(
        {
            "hour_start": floor_timestamp("arrived_at", HOUR),
            "lag": micros_between("event_timestamp", "arrived_at"),
        }
    )
    hourly_stats = lags.groupBy("hour_start").agg(
        F.count("*").alias("event_count"),
        avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        micros_between(F.max("event_timestamp"), F.max("arrived_at")).alias(
            "freshness"
        ),
    )
    p95_lags = values_at_ranks(
        lags,
        ["hour_start"],
        "lag",
        lambda total: {"p95_lag": ceil_div(total * 95, 100)},
    )
    duration_cols = ("avg_lag", "max_lag", "p95_lag", "freshness")
    return hourly_stats.join(p95_lags, "hour_start").select(
        "hour_start",
        "event_count",
        *((col(name) / SECOND).alias(f"{name}_seconds") for name in duration_cols),
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that match only when the values are equal, normalizing every numeric zero to ``0``."""
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, TimestampType):
        return unix_micros(column).cast("string")
    if isinstance(field.dataType, NumericType):
        return when(column == 0, "0").otherwise(column.cast("string"))
    return column.cast("string")
