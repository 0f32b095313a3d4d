"""Traffic analytics: event volume, anomaly detection (spikes and outages) and bot detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
)

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.functions.instants import (
    HOUR,
    MINUTE,
    floor_timestamp,
    time_bucket_index,
)
from shoptrail.functions.numbers import floor_div
from shoptrail.operators.ordered import running_sum, with_running_aggregates
from shoptrail.schema import PURCHASE

BASELINE_DAYS = 7


def events_per_minute(events: DataFrame) -> DataFrame:
    """Count events and purchases per minute of event time. Accepts a batch or streaming DataFrame."""
    return (
        events.filter(col("event_timestamp").isNotNull())
        .groupBy(floor_timestamp("event_timestamp", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )


def traffic_anomalies(events: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Compute the z-score of each hour's event count against the same hour of the previous seven days.

    Hours without events count as 0. Days without any events, and the first week, which has no full baseline,
    are not scored.
    """
    hourly_counts = (
        events.filter(col("event_timestamp").isNotNull())
        .groupBy(time_bucket_index("event_timestamp", HOUR).alias("slot"))
        .count()
        .groupBy(floor_div(col("slot"), 24).alias("day"))
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("counts"))
        .withColumn("slot", explode(sequence(col("day") * 24, col("day") * 24 + 23)))
        .select(
            "day",
            "slot",
            coalesce(try_element_at("counts", "slot"), lit(0)).alias("event_count"),
        )
    )
    hour_of_day_window = Window.partitionBy(pmod("slot", lit(24)))
    baseline_window = hour_of_day_window.orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    # Use exact decimal sums so that the standard deviation is exactly 0 when all seven counts are equal.
    decimal_count = col("event_count").cast("decimal(14, 0)")
    total, sum_of_squares = (
        coalesce(F.sum(term).over(baseline_window), lit(0))
        for term in (decimal_count, decimal_count * decimal_count)
    )
    variance_numerator = (sum_of_squares * BASELINE_DAYS - total * total).cast("double")
    with_baseline = hourly_counts.select(
        timestamp_micros(col("slot") * HOUR).alias("hour_start"),
        "event_count",
        (total.cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        sqrt(variance_numerator / (BASELINE_DAYS * (BASELINE_DAYS - 1))).alias(
            "baseline_stddev"
        ),
        (col("day") - F.min("day").over(hour_of_day_window)).alias("days_of_history"),
    )
    return (
        with_baseline.filter(col("days_of_history") >= BASELINE_DAYS)
        .drop("days_of_history")
        .withColumn(
            "z_score",
            try_divide(col("event_count") - col("baseline_mean"), "baseline_stddev"),
        )
        .withColumn(
            "is_anomaly",
            coalesce(F.round(F.abs("z_score"), 6) > z_threshold, lit(False)),
        )
    )


def bot_users(
    events: DataFrame, threshold: int = 20, window_micros: int = MINUTE
) -> DataFrame:
    """Return users with at least ``threshold`` distinct event timestamps in a sliding window of ``window_micros``.

    A window's count is the running count at its end minus that at its start, so one running count covers all windows.
    """
    event_micros = col("instant")
    window_bounds = (
        events.filter(has_timestamp_and_keys("user_id"))
        .select("user_id", unix_micros("event_timestamp").alias("instant"))
        .distinct()
        .withColumn("is_end", explode(lit([0, 1])))
    )
    is_end = col("is_end")
    running_aggs = {"before": running_sum(1 - is_end)}
    return (
        with_running_aggregates(
            window_bounds,
            ["user_id"],
            event_micros + is_end * lit(window_micros).cast("long"),
            running_aggs,
            inclusive=False,
        )
        .groupBy("user_id", "instant")
        .agg(F.sum(col("before") * (2 * is_end - 1)).alias("in_span"))
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak_actions"),
            timestamp_micros(
                max_by(event_micros, struct("in_span", -event_micros))
            ).alias("peak_start"),
            count("*").alias("total_actions"),
        )
        .filter(col("peak_actions") >= threshold)
    )
