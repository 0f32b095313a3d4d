"""Operational metrics for ingestion volume, storage and per-file transform runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from shoptrail.functions.instants import (
    MINUTE,
    SECOND,
    floor_timestamp,
    micros_between,
    time_bucket_index,
    utc_date,
)
from shoptrail.functions.numbers import (
    ceil_div,
    floor_div,
    exceeds_alarm_threshold,
    sum_or_zero,
)
from shoptrail.functions.object_keys import parse_partition_date
from shoptrail.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.sources.listings import RAW_AREA
from shoptrail.sources.objects import extract_notified_keys
from shoptrail.sources.scratch import materialize

ALARM_PERIOD_MICROS = 5 * MINUTE


def incoming_per_minute(lines: DataFrame) -> DataFrame:
    """Count records and bytes per arrival minute, along with the number of idle minutes preceding it."""
    minute_totals = lines.groupBy(
        time_bucket_index("arrived_at", MINUTE).alias("minute")
    ).agg(
        count("*").alias("record_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )
    minute = col("minute")
    running_aggs = {"previous": running_max(minute)}
    return with_running_aggregates(
        minute_totals, [], minute, running_aggs, inclusive=False
    ).select(
        timestamp_micros(minute * MINUTE).alias("minute_start"),
        "record_count",
        "byte_count",
        (minute - col("previous") - 1).alias("idle_minutes_before"),
    )


def storage_stats(objects: DataFrame) -> DataFrame:
    """Summarize an object inventory by area and partition date: files, bytes and size ratio to that date's raw data."""
    stats = (
        objects.withColumn("folder_date", parse_partition_date("object_key"))
        .groupBy("area", "folder_date")
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("max_bytes"),
        )
    )
    is_undated = col("folder_date").isNull()
    # Undated areas have no raw baseline to compare against, so each gets its own window partition.
    date_window = Window.partitionBy("folder_date", when(is_undated, col("area")))
    raw_bytes = F.max(
        when(~is_undated & (col("area") == RAW_AREA), col("total_bytes"))
    ).over(date_window)
    return stats.withColumn("ratio_to_raw", try_divide("total_bytes", raw_bytes))


def transform_run_metrics(runs: DataFrame) -> DataFrame:
    """Compute invocations, errors, throttles, durations and the error alarm state per five-minute period."""
    was_invoked = col("run_status") != "throttled"
    duration = when(was_invoked, col("duration_ms"))
    return (
        runs.groupBy(
            floor_timestamp("started_at", ALARM_PERIOD_MICROS).alias("period_start")
        )
        .agg(
            count_if(was_invoked).alias("invocations"),
            count_if(col("run_status") == "error").alias("errors"),
            count_if(~was_invoked).alias("throttles"),
            avg(duration).alias("avg_duration_ms"),
            F.max(duration).alias("max_duration_ms"),
        )
        .withColumns(
            {
                "error_rate": try_divide("errors", "invocations"),
                "alarm": exceeds_alarm_threshold("errors", "invocations"),
            }
        )
    )


def transform_concurrency(runs: DataFrame) -> DataFrame:
    """Compute the number of active runs and the peak concurrency per minute.

    A run is active from its first microsecond through its last, inclusive. A sweep line is applied to each
    minute independently, and the result is offset by the number of runs still open from earlier minutes.
    """
    start_micros = unix_micros("started_at")
    end_micros = start_micros + col("duration_ms").cast("long") * 1000 - 1
    boundaries = (
        runs.filter(col("duration_ms") > 0)
        .select(posexplode(array(start_micros, end_micros)).alias("is_last", "instant"))
        .groupBy("instant")
        .agg(
            count_if(col("is_last") == 0).alias("opened"),
            F.sum("is_last").alias("closed"),
        )
        .withColumn("minute", floor_div(col("instant"), MINUTE))
    )
    net_change = col("opened") - col("closed")
    relative_concurrency = F.sum(net_change).over(
        Window.partitionBy("minute").orderBy("instant")
    ) + col("closed")
    minute_stats = (
        boundaries.withColumn("rise", relative_concurrency)
        .groupBy("minute")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(net_change).alias("net"),
            F.max("rise").alias("rise"),
        )
    )

    minute = col("minute")
    running_aggs = {"left_open": running_sum("net"), "previous": running_max(minute)}
    with_carryover = with_running_aggregates(
        minute_stats, [], minute, running_aggs, inclusive=False
    )
    # Gap-fill the minutes since the previous start or end, because open runs are active in those too.
    open_runs = coalesce("left_open", lit(0))
    fill_start = when(open_runs > 0, col("previous") + 1).otherwise(minute)
    is_current_minute = col("covered") == minute
    return with_carryover.withColumn(
        "covered", explode(sequence(fill_start, minute))
    ).select(
        timestamp_micros(col("covered") * MINUTE).alias("minute_start"),
        (open_runs + when(is_current_minute, col("opened")).otherwise(0)).alias(
            "active_runs"
        ),
        (open_runs + when(is_current_minute, col("rise")).otherwise(0)).alias(
            "peak_concurrency"
        ),
    )


def file_processing_audit(
    objects: DataFrame, notifications: DataFrame, runs: DataFrame
) -> DataFrame:
    """Classify each raw object as ``unannounced``, ``pending``, ``failed``, ``done`` or ``repeated``."""
    succeeded = col("run_status") == "ok"
    per_notification = runs.groupBy("notice_id").agg(
        count("*").alias("runs"),
        count_if(succeeded).alias("ok_runs"),
        F.min(when(succeeded, col("started_at"))).alias("first_ok_at"),
    )
    # Materialize the right side so Spark can split a skewed join when one notification lists many of the objects.
    per_object = (
        extract_notified_keys(notifications)
        .distinct()
        .join(materialize(per_notification, "runs"), "notice_id", "left")
        .groupBy("object_key")
        .agg(
            count("*").alias("notice_count"),
            sum_or_zero("runs").alias("run_count"),
            sum_or_zero("ok_runs").alias("ok_runs"),
            F.min("first_ok_at").alias("first_ok_at"),
        )
    )
    count_cols = ["notice_count", "run_count", "ok_runs"]
    outcome = (
        when(col("notice_count") == 0, "unannounced")
        .when(col("run_count") == 0, "pending")
        .when(col("ok_runs") == 0, "failed")
        .when(col("ok_runs") == 1, "done")
        .otherwise("repeated")
    )
    return (
        objects.select("object_key")
        .join(per_object, "object_key", "left")
        .fillna(0, count_cols)
        .select("object_key", *count_cols, outcome.alias("outcome"), "first_ok_at")
    )


def transform_latency(raw_listing: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute the latency from raw object delivery to the start of its first successful transform, by delivery date.

    ``audit`` is the :func:`file_processing_audit` output for the same objects. Percentiles are exact and not
    interpolated. They cover only transformed objects, and are null for dates that have none.
    """
    latencies = raw_listing.join(audit, "object_key").select(
        utc_date("modified_at").alias("delivery_date"),
        micros_between("modified_at", "first_ok_at").alias("wait"),
    )
    latencies = materialize(latencies, "waits")
    percentiles = {
        "p50_wait_seconds": 50,
        "p95_wait_seconds": 95,
        "max_wait_seconds": 100,
    }
    percentile_values = values_at_ranks(
        latencies,
        ["delivery_date"],
        "wait",
        lambda total: {
            name: ceil_div(total * percentile, 100)
            for name, percentile in percentiles.items()
        },
    )
    daily_counts = latencies.groupBy("delivery_date").agg(
        count("*").alias("files"), count("wait").alias("transformed_files")
    )
    seconds_cols = [(col(name) / SECOND).alias(name) for name in percentiles]
    return daily_counts.join(percentile_values, "delivery_date", "left").select(
        *daily_counts.columns, *seconds_cols
    )
