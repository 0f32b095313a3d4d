"""Run log analytics: report query cost, job status and throttling of the per-file transform."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from shoptrail.analytics.monitoring import ALARM_PERIOD_MICROS
from shoptrail.functions.instants import (
    SECOND,
    micros_between,
    time_bucket_index,
    utc_date,
)
from shoptrail.functions.numbers import ceil_div, floor_div, sum_or_zero
from shoptrail.operators.hot_keys import salted_join, with_group_aggregate
from shoptrail.operators.ordered import running_sum, with_running_aggregates
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.sources.scratch import materialize

USD_PER_TERABYTE = 5


def query_run_metrics(
    runs: DataFrame, usd_per_terabyte: float = USD_PER_TERABYTE
) -> DataFrame:
    """Summarize runs per report and day: counts, failures, durations, bytes scanned, cost and runs without pruning.

    Durations cover successful runs only, and the 95th percentile is exact and not interpolated. Ad hoc queries
    are grouped together under a null report name.
    """
    status = col("run_status")
    total_partitions = col("partitions_total")
    # Wrap the join key in a struct so that rows with a null report name still match.
    report_day = struct("report_name", utc_date("started_at").alias("run_date"))
    success_duration_ms = when(status == "SUCCEEDED", col("duration_ms").cast("long"))
    deduped_runs = materialize(
        runs.distinct().withColumns(
            {"report_day": report_day, "millis": success_duration_ms}
        ),
        "report-runs",
    )
    p95_durations = values_at_ranks(
        deduped_runs,
        ["report_day"],
        "millis",
        lambda count: {"p95": ceil_div(count * 95, 100)},
    )
    daily_stats = deduped_runs.groupBy("report_day").agg(
        F.count("*").alias("runs"),
        count_if(status == "FAILED").alias("failed_runs"),
        avg("millis").alias("avg"),
        F.max("millis").alias("max"),
        sum_or_zero("bytes_scanned").alias("total_bytes"),
        count_if(
            (total_partitions > 1) & (col("partitions_read") >= total_partitions)
        ).alias("unpruned_runs"),
    )
    return daily_stats.join(p95_durations, "report_day", "left").select(
        "report_day.*",
        "runs",
        "failed_runs",
        *(
            (col(name) / 1000).alias(f"{name}_seconds")
            for name in ("avg", "p95", "max")
        ),
        "total_bytes",
        (col("total_bytes") / 1e12 * usd_per_terabyte).alias("cost_usd"),
        "unpruned_runs",
    )


def job_run_status(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Summarize each job's runs started before ``as_of``: outcomes, durations, worker hours and last success."""
    status = col("run_status")
    sort_key = struct("started_at", "job_run_id")
    succeeded = status == "SUCCEEDED"
    failed = status.isin("FAILED", "TIMEOUT")
    started_runs = runs.filter(col("started_at") < as_of)
    last_success_at = F.max("last_success.started_at")
    return (
        with_group_aggregate(
            started_runs,
            ["job_name"],
            "last_success",
            F.max,
            when(succeeded, sort_key),
            salt_by="job_run_id",
        )
        .groupBy("job_name")
        .agg(
            F.count("*").alias("runs"),
            count_if(succeeded).alias("successes"),
            count_if(failed).alias("failures"),
            avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_or_zero(
                col("workers").cast("long") * col("duration_ms") / 3_600_000
            ).alias("worker_hours"),
            max_by(status, sort_key).alias("last_status"),
            last_success_at.alias("last_success_at"),
            floor_div(micros_between(last_success_at, lit(as_of)), SECOND).alias(
                "success_age_seconds"
            ),
            count_if(
                failed & coalesce(sort_key > col("last_success"), lit(True))
            ).alias("failures_since_success"),
        )
    )


def throttle_alarms(runs: DataFrame, threshold: int = 1) -> DataFrame:
    """Merge consecutive five-minute periods that each have at least ``threshold`` throttled runs into alarms.

    ``notices_hit`` counts the notifications throttled during an alarm, and ``notices_unrecovered`` counts those
    among them with no successful run at any time.
    """
    is_throttled = col("run_status") == "throttled"
    runs_with_period = runs.withColumn(
        "period", time_bucket_index("started_at", ALARM_PERIOD_MICROS)
    )
    period_counts = runs_with_period.groupBy("period").agg(
        F.count("*").alias("attempts"), count_if(is_throttled).alias("throttles")
    )
    alarm_periods = period_counts.filter(col("throttles") >= threshold)
    period = col("period")
    # Gaps and islands: period minus rank is constant across consecutive alarm periods.
    islands = with_running_aggregates(
        alarm_periods, [], period, {"rank": running_sum(lit(1))}, inclusive=True
    )
    islands = materialize(
        islands.withColumn("stretch", period - col("rank")), "stretches"
    )

    throttled_notifications = (
        runs_with_period.filter(is_throttled & col("notice_id").isNotNull())
        .select("period", "notice_id")
        .distinct()
    )
    recovered_notifications = (
        runs.filter(col("run_status") == "ok")
        .select("notice_id", lit(True).alias("recovered"))
        .distinct()
    )
    notification_counts = (
        salted_join(throttled_notifications, islands, ["period"], salt_by="notice_id")
        .select("stretch", "notice_id")
        .distinct()
        .join(recovered_notifications, "notice_id", "left")
        .groupBy("stretch")
        .agg(
            F.count("*").alias("notices_hit"),
            count_if(col("recovered").isNull()).alias("notices_unrecovered"),
        )
    )
    alarms = islands.groupBy("stretch").agg(
        timestamp_micros(F.min(period) * ALARM_PERIOD_MICROS).alias("alarm_start"),
        timestamp_micros((F.max(period) + 1) * ALARM_PERIOD_MICROS).alias("alarm_end"),
        F.sum("attempts").alias("attempts"),
        F.sum("throttles").alias("throttles"),
    )
    return alarms.join(notification_counts, "stretch", "left").fillna(0).drop("stretch")
