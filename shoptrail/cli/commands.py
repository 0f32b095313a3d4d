"""CLI commands, one per function. Each docstring is the command's help text, and the parameters are its options."""

import datetime as dt
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.monitoring import file_processing_audit
from shoptrail.jobs import (
    batch_load,
    compaction,
    end_to_end,
    erasure,
    incremental,
    retention,
)
from shoptrail.jobs.conform import conform as conform_files
from shoptrail.jobs.crawl import crawl as crawl_files
from shoptrail.jobs.crawl import partition_summary, repair_partitions
from shoptrail.jobs.evolution import append_with_columns
from shoptrail.jobs.publish import publish_reports, run_sql_report
from shoptrail.jobs.quarantine import quarantine_table
from shoptrail.jobs.rebuild import rebuild_event_table
from shoptrail.jobs.redrive import build_redrive_notifications
from shoptrail.jobs.reprocess import reprocess_upsert
from shoptrail.jobs.requeue import replay_quarantine
from shoptrail.jobs.scrub import scrub_page_urls
from shoptrail.models.embeddings import similar_products
from shoptrail.plans.catalogue import PLANS
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.inputs import INPUT_SCHEMAS
from shoptrail.sources.lines import Correction
from shoptrail.sources.listings import build_inventory, list_folder
from shoptrail.sources.objects import fetch_from_folder
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.results import save_result
from shoptrail.sources.tables import Table, event_table
from shoptrail.streaming import (
    alarms,
    carts,
    conversion,
    dedup,
    delivery,
    files,
    summaries,
    trending,
    visits,
)
from shoptrail.streaming.load import stream_load
from shoptrail.streaming.runtime import (
    TRIGGER_INTERVAL_SECONDS,
    Schedule,
    read_arrival_stream,
)

# Live table name -> (streaming job that maintains it, input table name, function that opens the table).
LIVE_TABLES = {
    "cart-conversion": (
        conversion.stream_cart_conversion,
        "shop_events",
        conversion.additions_table,
    ),
    "daily-revenue": (
        summaries.stream_daily_revenue,
        "shop_events",
        summaries.revenue_table,
    ),
    "dedup": (dedup.stream_dedup, "shop_events", dedup.passed_table),
    "error-alarm": (alarms.stream_error_alarm, "raw_lines", alarms.alarms_table),
    "events-per-minute": (
        summaries.stream_events_per_minute,
        "shop_events",
        summaries.minutes_table,
    ),
    "open-carts": (carts.stream_open_carts, "shop_events", carts.carts_table),
    "products": (
        summaries.stream_product_upsert,
        "shop_events",
        summaries.products_table,
    ),
    "trending": (
        trending.stream_trending_products,
        "shop_events",
        trending.ranking_table,
    ),
    "visits": (visits.stream_visits, "shop_events", visits.visits_table),
}


@dataclass(frozen=True)
class Feed:
    """Options shared by all streaming commands: input path, checkpoint location, trigger and batch size."""

    spark: SparkSession
    arrivals: str
    checkpoint: str
    catch_up: bool = False
    interval_seconds: int = TRIGGER_INTERVAL_SECONDS
    batch_bytes: int | None = None

    def rows(self, source: str) -> DataFrame:
        """Read the input path as a stream, using the schema of the input table ``source``."""
        return read_arrival_stream(
            self.spark, self.arrivals, INPUT_SCHEMAS[source], self.batch_bytes
        )

    def schedule(self) -> Schedule:
        return Schedule(self.checkpoint, self.catch_up, self.interval_seconds)

    def run(
        self, source: str, job: Callable[..., StreamingQuery], *args: object
    ) -> None:
        """Start the job on the input stream and block until it terminates."""
        job(self.rows(source), self.schedule(), *args).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a predefined query on a data directory, and show or save the result."""
    result = PLANS[name](spark, data)
    _show(save_result(result, output, file_format) if output else result)


def publish(
    table: str,
    entry: CatalogTable,
    output: str,
    date: dt.date,
    reports: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Publish all twelve standard reports, or a selected subset."""
    print(
        *publish_reports(
            _ensure_registered(table, entry), output, date, reports, file_format
        ),
        sep="\n",
    )


def sql(
    statement: str,
    table: str,
    entry: CatalogTable,
    output: str,
    file_format: str = "parquet",
) -> None:
    """Run a SQL query against the event table and save the result."""
    _show(
        run_sql_report(_ensure_registered(table, entry), statement, output, file_format)
    )


def similar(spark: SparkSession, product_id: str, embeddings: str) -> None:
    """Show the ten products most similar to the given product."""
    _show(similar_products(spark.read.parquet(embeddings), product_id))


def load(
    spark: SparkSession,
    raw: str,
    table: str,
    quarantine: str,
    entry: CatalogTable,
    lenient: bool = False,
) -> None:
    """Load the entire raw zone into the event table."""
    job = batch_load.batch_transform if lenient else batch_load.validated_load
    print(job(spark, raw, table, quarantine, entry))


def flow(
    spark: SparkSession,
    lines: str,
    delivery_name: str,
    output: str,
    entry: CatalogTable,
) -> None:
    """Ingest, validate and load raw lines, and save the daily revenue report."""
    _show(
        end_to_end.raw_to_daily_revenue(
            _read(spark, lines, "raw_lines"), delivery_name, output, entry
        )
    )


def merge(
    spark: SparkSession,
    lines: str,
    table: str,
    bookmark: str,
    entry: CatalogTable,
    until: dt.datetime | None = None,
) -> None:
    """Incrementally load raw lines after the bookmark, inserting only new events."""
    target = event_table(spark, table)
    job_bookmark = incremental.Bookmark(spark, bookmark)
    incremental.incremental_load(
        _read(spark, lines, "raw_lines"), target, job_bookmark, until
    )
    entry.register(target.path, target.schema)


def append(
    spark: SparkSession,
    lines: str,
    delivery_name: str,
    table: str,
    entry: CatalogTable,
    fields: Sequence[str] = (),
) -> None:
    """Append all valid events from raw lines, adding the given extra fields as new columns."""
    source = _read(spark, lines, "raw_lines")
    target = event_table(spark, table)
    print(
        f"appended {append_with_columns(source, target, entry, fields, delivery_name).rows} events"
    )


def reprocess(spark: SparkSession, lines: str, table: str, entry: CatalogTable) -> None:
    """Reprocess raw lines and upsert the events into the event table."""
    target = event_table(spark, table)
    _show(
        reprocess_upsert(_read(spark, lines, "raw_lines"), target)
        .groupBy("origin")
        .count()
    )
    entry.register(target.path, target.schema)


def rebuild(
    spark: SparkSession, table: str, output: str, quarantine: str, entry: CatalogTable
) -> None:
    """Rewrite the table without placeholder values or duplicates, and point the catalog at the new files."""
    rebuild_event_table(
        event_table(spark, table).read(), event_table(spark, output), quarantine, entry
    )


def scrub(spark: SparkSession, table: str, output: str) -> None:
    """Rewrite the table, masking the addresses found in its page URLs."""
    _show(scrub_page_urls(event_table(spark, table).read(added_columns=True), output))


def requeue(
    spark: SparkSession,
    quarantine: str,
    table: str,
    entry: CatalogTable,
    field: str,
    wrong: str,
    right: str,
) -> None:
    """Correct a field value in the quarantined lines, and load those that now pass validation."""
    tables = quarantine_table(spark, quarantine), event_table(spark, table), entry
    _show(
        replay_quarantine(*tables, Correction(field, wrong, right))
        .groupBy("outcome")
        .count()
    )


def conform(spark: SparkSession, table: str, output: str, entry: CatalogTable) -> None:
    """Rewrite files with inconsistent partition layouts and types as one table, and show the mismatches."""
    mismatches = conform_files(table, event_table(spark, output), entry)
    _show(
        mismatches.groupBy("subject", "found", "documented")
        .count()
        .orderBy("subject", "found")
    )


def erase(spark: SparkSession, users: str, table: str, raw: str) -> None:
    """Erase the given users' data from the event table and the raw zone."""
    user_ids = spark.read.text(users).toDF("user_id").filter("user_id != ''")
    root_paths = (table, raw)
    rewritten = erasure.erase_from_table(event_table(spark, table), user_ids)
    rewritten += erasure.erase_from_raw_zone(RawZone(spark, raw), user_ids)
    print(
        f"rewrote {len(rewritten)} folders; to finish, delete",
        *(f"{root}/_journal/replaced" for root in root_paths),
    )


def compact(
    spark: SparkSession, table: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> None:
    """Compact the small files in each partition."""
    compaction.compact(event_table(spark, table), target_bytes)


def crawl(table: str, entry: CatalogTable, from_scratch: bool = False) -> None:
    """Infer the table's schema and partitions from its files, and register them in the catalog."""
    crawl_files(table, entry, from_scratch=from_scratch)
    _show(partition_summary(entry).orderBy("folder"))


def repair(entry: CatalogTable) -> None:
    """Register a table's missing partitions, and show its stale ones."""
    _show(repair_partitions(entry).filter("outcome != 'kept'").orderBy("folder"))


def retire(entry: CatalogTable, as_of: dt.datetime, days: int) -> None:
    """Drop a table's expired partitions from the catalog without deleting their files."""
    _show(
        retention.apply_partition_retention(entry, as_of.date(), days)
        .filter("retired")
        .orderBy("folder")
    )


def expire(
    spark: SparkSession, raw: str, listing: str, as_of: dt.datetime, output: str
) -> None:
    """List the expired and retained raw files and saved results."""
    inventory = build_inventory(
        list_folder(spark, raw), _read(spark, listing, "stored_objects")
    )
    _show(retention.write_expiry_lists(inventory, as_of, output).expired)


def deliver(feed: Feed, raw: str) -> None:
    """Stream incoming lines into the raw zone, flushing after each interval or 5 MB."""
    delivery.deliver_when_due(
        feed.rows("raw_lines"), feed.arrivals, feed.schedule(), raw, threading.Event()
    )


def load_arrivals(feed: Feed, table: str, quarantine: str, entry: CatalogTable) -> None:
    """Validate and load a stream of raw lines."""
    feed.run(
        "raw_lines", stream_load, event_table(feed.spark, table), quarantine, entry
    )


def load_files(
    feed: Feed, raw: str, table: str, ledger: str, entry: CatalogTable
) -> None:
    """Transform the raw files referenced by incoming file notifications."""
    feed.run(
        "file_notices",
        files.file_transform,
        partial(fetch_from_folder, raw),
        table,
        ledger,
        entry,
    )


def redrive(spark: SparkSession, raw: str, arrivals: str, runs: str) -> None:
    """Enqueue a notification for each raw file that was never transformed successfully."""
    listing = list_folder(spark, raw)
    notifications = _read(spark, arrivals, "file_notices")
    audit = file_processing_audit(
        listing, notifications, _read(spark, runs, "transform_runs")
    )
    write_result = Table(spark, arrivals, notifications.schema).append(
        build_redrive_notifications(listing, audit)
    )
    print(f"announced {write_result.rows} files again")


def track(feed: Feed, live_table: str, output: str) -> None:
    """Run the streaming job that maintains a live table."""
    job, source, _ = LIVE_TABLES[live_table]
    feed.run(source, job, output)


def current(
    spark: SparkSession, live_table: str, tracked: str, output: str | None = None
) -> None:
    """Show or save the current rows of a live table."""
    *_, open_table = LIVE_TABLES[live_table]
    df = open_table(spark, tracked).read()
    _show(save_result(df, output) if output else df)


COMMANDS = (
    query,
    publish,
    sql,
    similar,
    load,
    flow,
    merge,
    append,
    reprocess,
    rebuild,
    scrub,
    requeue,
    conform,
    erase,
    compact,
    crawl,
    repair,
    retire,
    expire,
    deliver,
    load_arrivals,
    load_files,
    redrive,
    track,
    current,
)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        path, recursiveFileLookup=True
    )


def _show(df: DataFrame) -> None:
    df.show(100, truncate=80)


def _ensure_registered(table: str, entry: CatalogTable) -> CatalogTable:
    if entry.exists():
        entry.require_location(table)
    else:
        crawl_files(table, entry)
    return entry
