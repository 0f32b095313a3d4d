"""One-week forecast of hourly traffic per device type, for capacity planning."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, median, pmod

from shoptrail.functions.instants import HOUR, micros_between, add_micros
from shoptrail.functions.numbers import floor_div, sum_or_zero
from shoptrail.models.outcome import Outcome
from shoptrail.schema import DEVICE_TYPES
from shoptrail.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
# Lookback window, in hours, averaged for the flat baseline that the model has to beat.
_FLAT_HOURS = 4 * _HOURS_PER_WEEK


def traffic_forecast(events: DataFrame, start: dt.datetime) -> Outcome:
    """Return actual and predicted event counts per device type for each of the 168 hours from ``start``.

    Daily volume is the median over all earlier days with traffic on the same weekday, which is robust to sale
    days and outages. It is distributed by each hour of day's share of historical traffic. Reports the mean
    absolute error of the model and of a flat baseline: each device type's hourly mean over the last four weeks.
    """
    hour, event_count = col("hour"), col("events")
    calendar_columns = {
        "weekday": pmod(floor_div(hour, 24), lit(7)),
        "clock": pmod(hour, lit(24)),
    }
    hourly_counts = materialize(_hourly_counts(events, start), "hours")
    history = hourly_counts.filter(hour < 0).withColumns(calendar_columns)
    daily_counts = history.groupBy("device_type", "weekday", floor_div(hour, 24)).agg(
        F.sum(event_count).alias("events")
    )
    weekday_medians = daily_counts.groupBy("device_type", "weekday").agg(
        median(event_count).alias("volume")
    )
    hour_of_day_counts = history.groupBy("device_type", "clock").agg(
        F.sum(event_count).alias("events")
    )
    hourly_shares = hour_of_day_counts.withColumn(
        "share",
        event_count / F.sum(event_count).over(Window.partitionBy("device_type")),
    ).drop("events")
    baseline = (
        history.filter(hour >= -_FLAT_HOURS)
        .groupBy("device_type")
        .agg((sum_or_zero(event_count) / _FLAT_HOURS).alias("flat"))
    )

    forecast = (
        events.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .select(
            explode(lit(list(DEVICE_TYPES))).alias("device_type"),
            col("id").alias("hour"),
        )
        .withColumns(calendar_columns)
        .join(hourly_counts, ["device_type", "hour"], "left")
        .join(weekday_medians, ["device_type", "weekday"], "left")
        .join(hourly_shares, ["device_type", "clock"], "left")
        .join(baseline, "device_type", "left")
        .fillna(0)
        .select(
            "device_type",
            add_micros(lit(start), hour * HOUR).alias("hour_start"),
            event_count.alias("actual_events"),
            (col("volume") * col("share")).alias("predicted_events"),
            "flat",
        )
    )
    forecast = materialize(forecast, "forecast")
    metrics = forecast.selectExpr(
        "avg(abs(predicted_events - actual_events)) AS mean_absolute_error",
        "avg(abs(flat - actual_events)) AS flat_mean_absolute_error",
    )
    return Outcome(forecast.drop("flat"), metrics.first().asDict())


def _hourly_counts(events: DataFrame, start: dt.datetime) -> DataFrame:
    """Count ``events`` per device type and ``hour`` offset from ``start``, for all history and the forecast week."""
    event_time = col("event_timestamp")
    filtered_events = events.filter(
        (event_time < start + dt.timedelta(weeks=1))
        & col("device_type").isin(*DEVICE_TYPES)
    )
    hour = floor_div(micros_between(lit(start), event_time), HOUR).alias("hour")
    return filtered_events.groupBy("device_type", hour).agg(count("*").alias("events"))
