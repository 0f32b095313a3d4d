"""Data quality checks and pipeline monitoring. See :mod:`shoptrail.analytics`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    completeness,
    monitoring,
    raw_quality,
    run_logs,
    storage,
    table_quality,
    traffic,
)
from shoptrail.sources.inputs import (
    read_lines_for_parsing,
    raw_files,
    raw_lines,
    read_input,
    shop_events,
)
from shoptrail.sources.listings import build_inventory, list_objects

STATUS_AS_OF = dt.datetime(2026, 2, 2, tzinfo=dt.UTC)
STORAGE_LIMIT_BYTES = 1_000_000


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that violate each validation rule, per arrival date."""
    return raw_quality.quality_report(read_lines_for_parsing(spark, data_dir))


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down received lines into blank, corrupt, invalid, duplicate and loaded, per arrival date."""
    return raw_quality.load_accounting(read_lines_for_parsing(spark, data_dir))


def file_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw file can be decoded and whether its line error rate exceeds 5%."""
    return raw_quality.file_error_rate(raw_files(spark, data_dir))


def raw_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's date and the number of its events that belong to a different date."""
    return raw_quality.raw_file_dates(raw_files(spark, data_dir))


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw event field, with its JSON types and when it was seen."""
    return raw_quality.raw_schema_profile(read_lines_for_parsing(spark, data_dir))


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fields were added to each event type's schema."""
    return raw_quality.schema_versions(read_lines_for_parsing(spark, data_dir))


def marker_event_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which probe events sent to the stream have reached the event table."""
    return completeness.marker_event_check(
        read_lines_for_parsing(spark, data_dir), shop_events(spark, data_dir)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid raw events that are unchanged, changed or missing in the event table, per arrival date."""
    return completeness.load_reconciliation(
        read_lines_for_parsing(spark, data_dir), shop_events(spark, data_dir)
    )


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the event table."""
    return table_quality.duplicate_events(shop_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event table column: nulls, default values, distinct values and maximum string length."""
    return table_quality.column_profile(shop_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and purchases that each lateness threshold would drop."""
    return table_quality.late_events(shop_events(spark, data_dir))


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to arrival time, per arrival hour."""
    return table_quality.delivery_freshness(shop_events(spark, data_dir))


def incoming_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records and bytes per minute, and report gaps with no traffic."""
    return monitoring.incoming_per_minute(raw_lines(spark, data_dir))


def storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per storage area and date."""
    raw_objects = list_objects(raw_files(spark, data_dir))
    other_objects = read_input(spark, data_dir, "stored_objects")
    return monitoring.storage_stats(build_inventory(raw_objects, other_objects))


def transform_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invocations, errors, throttles and duration of the per-file transform, per 5-minute window."""
    return monitoring.transform_run_metrics(
        read_input(spark, data_dir, "transform_runs")
    )


def transform_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent transform runs per minute."""
    return monitoring.transform_concurrency(
        read_input(spark, data_dir, "transform_runs")
    )


def file_processing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify raw files that had no notification, were never transformed, or were transformed more than once."""
    notifications, runs = (
        read_input(spark, data_dir, name) for name in ("file_notices", "transform_runs")
    )
    return monitoring.file_processing_audit(
        raw_files(spark, data_dir), notifications, runs
    )


def transform_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from raw file delivery to first successful transform, per delivery date."""
    listing = list_objects(raw_files(spark, data_dir))
    return monitoring.transform_latency(listing, file_processing_audit(spark, data_dir))


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events and purchases per minute of event time."""
    return traffic.events_per_minute(shop_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's traffic against the same hour of the previous week."""
    return traffic.traffic_anomalies(shop_events(spark, data_dir))


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts that acted 20 times or more within a minute."""
    return traffic.bot_users(shop_events(spark, data_dir))


def query_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise runtime, bytes scanned, cost and runs without partition pruning, per report and day."""
    return run_logs.query_run_metrics(read_input(spark, data_dir, "report_runs"))


def job_run_status(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = STATUS_AS_OF
) -> DataFrame:
    """Report failures, duration, worker hours and time since last success for each crawler and batch load."""
    return run_logs.job_run_status(read_input(spark, data_dir, "job_runs"), as_of)


def throttle_alarms(
    spark: SparkSession, data_dir: str, threshold: int = 1
) -> DataFrame:
    """Find the intervals in which the per-file transform was throttled, and the notifications lost as a result."""
    return run_logs.throttle_alarms(
        read_input(spark, data_dir, "transform_runs"), threshold
    )


def storage_size_alarm(
    spark: SparkSession, data_dir: str, limit_bytes: int = STORAGE_LIMIT_BYTES
) -> DataFrame:
    """Report each storage area's daily size and bytes past retention, with an alarm above ``limit_bytes``."""
    raw_objects = list_objects(raw_files(spark, data_dir))
    other_objects = read_input(spark, data_dir, "stored_objects")
    return storage.storage_size_alarm(
        build_inventory(raw_objects, other_objects), limit_bytes
    )


def table_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last write time of the event table and each partition, flagging changes since registration."""
    listing, partitions = (
        read_input(spark, data_dir, name)
        for name in ("stored_objects", "catalog_partitions")
    )
    return storage.table_last_updated(listing, partitions)
