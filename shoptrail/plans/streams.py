"""Streaming jobs, each run by replaying a stored table in arrival order. See :mod:`shoptrail.streaming`.

Each job is stopped halfway and resumed from its checkpoint. The plan returns the job's final output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs.redrive import build_redrive_notifications
from shoptrail.plans import health
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.inputs import (
    read_lines_for_parsing,
    raw_files,
    raw_lines,
    read_input,
    shop_events,
)
from shoptrail.sources.listings import list_objects
from shoptrail.sources.live_tables import LiveTable
from shoptrail.sources.objects import fetch_from_table
from shoptrail.sources.raw_zone import compute_zone_stats
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, event_table
from shoptrail.streaming import (
    alarms,
    carts,
    conversion,
    dedup,
    delivery,
    files,
    load,
    summaries,
    trending,
    visits,
)
from shoptrail.streaming.replay import replay


def deliver_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to gzip files partitioned by arrival date, and return statistics for each partition."""
    raw_path = Workspace(spark, "deliver").root
    replay(
        raw_lines(spark, data_dir),
        partial(delivery.deliver_raw_zone, raw_path=raw_path),
    )
    return compute_zone_stats(spark, raw_path)


def file_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each raw file that has a notification exactly once, and return the registered event table."""
    catalog_table, _ = _run_file_transform(
        raw_files(spark, data_dir), read_input(spark, data_dir, "file_notices")
    )
    return catalog_table.read()


def redrive_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend notifications for raw files with no successful run, transform them, and return per-file results."""
    objects = raw_files(spark, data_dir)
    audit = materialize(health.file_processing_audit(spark, data_dir), "audit")
    _, ledger = _run_file_transform(
        objects, build_redrive_notifications(list_objects(objects), audit)
    )
    return audit.selectExpr("object_key", "outcome AS missed_as").join(
        ledger.read().drop("key_date"), "object_key"
    )


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first valid record of each event as it arrives, and return the registered event table."""
    workspace = Workspace(spark, "load")
    catalog_table = workspace.catalog_entry()
    sinks = {
        "table": event_table(spark, workspace.path("events")),
        "quarantine_path": workspace.path("quarantine"),
    }
    replay(
        read_lines_for_parsing(spark, data_dir),
        partial(load.stream_load, entry=catalog_table, **sinks),
    )
    return catalog_table.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that are redelivered within one day."""
    return _run_stream_to_table(
        shop_events(spark, data_dir), dedup.stream_dedup, dedup.passed_table
    )


def stream_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which the raw line error rate exceeded 5%."""
    return _run_stream_to_table(
        read_lines_for_parsing(spark, data_dir),
        alarms.stream_error_alarm,
        alarms.alarms_table,
    )


def stream_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and purchases per minute of event time."""
    return _run_stream_to_table(
        _load_events(spark, data_dir),
        summaries.stream_events_per_minute,
        summaries.minutes_table,
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, units and revenue per day and category."""
    events = _load_events(
        spark, data_dir, "product_category", "product_price", "quantity"
    )
    return _run_stream_to_table(
        events, summaries.stream_daily_revenue, summaries.revenue_table
    )


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest name, category and price."""
    events = _load_events(
        spark,
        data_dir,
        "product_id",
        "product_name",
        "product_category",
        "product_price",
    )
    return _run_stream_to_table(
        events, summaries.stream_product_upsert, summaries.products_table
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, extending and merging visits as late events arrive."""
    return _run_stream_to_table(
        _load_events(spark, data_dir, "user_id"),
        visits.stream_visits,
        visits.visits_table,
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by views in each one-hour window, sliding every 15 minutes."""
    events = _load_events(spark, data_dir, "product_id")
    return _run_stream_to_table(
        events, trending.stream_trending_products, trending.ranking_table
    )


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each add-to-cart event and whether it converted to a purchase within one hour."""
    events = _load_events(spark, data_dir, "session_id", "product_id")
    return _run_stream_to_table(
        events, conversion.stream_cart_conversion, conversion.additions_table
    )


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current contents of each user's cart."""
    events = _load_events(spark, data_dir, "user_id", "product_id", "quantity")
    return _run_stream_to_table(events, carts.stream_open_carts, carts.carts_table)


def _run_file_transform(
    objects: DataFrame, notifications: DataFrame
) -> tuple[CatalogTable, Table]:
    """Replay ``notifications`` through the per-file transform, and return the event table and the file ledger."""
    workspace = Workspace(objects.sparkSession, "files")
    catalog_table = workspace.catalog_entry()
    ledger = files.file_ledger(workspace.spark, workspace.path("ledger"))
    job = partial(
        files.file_transform,
        fetch=partial(fetch_from_table, objects),
        table_path=workspace.path("events"),
        ledger_path=ledger.path,
        entry=catalog_table,
    )
    replay(notifications, job, order="sent_at")
    return catalog_table, ledger


def _load_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return shop_events(spark, data_dir).select(
        "arrived_at", "event_timestamp", "event_type", *columns
    )


def _run_stream_to_table(
    rows: DataFrame,
    job: Callable[..., StreamingQuery],
    open_table: Callable[[SparkSession, str], Table | LiveTable],
) -> DataFrame:
    root = Workspace(rows.sparkSession, "stream").root
    replay(rows, partial(job, root=root))
    table = open_table(rows.sparkSession, root)
    return table.read().drop(*table.partition_by)
