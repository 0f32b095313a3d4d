"""Streaming transform of whole raw files, triggered by new-object notifications."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.object_keys import parse_partition_date
from shoptrail.operators.dedup import filter_new_rows
from shoptrail.operators.transform import enrich_events, fill_defaults
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.lines import CORRUPT_LINE, has_status, is_event, parse_lines
from shoptrail.sources.objects import extract_notified_keys, read_object_lines
from shoptrail.sources.scratch import cached
from shoptrail.sources.tables import Table, event_table
from shoptrail.streaming.runtime import Schedule, start

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "object_key string, readable boolean, records bigint, corrupt_lines bigint, undated_events bigint, key_date date"


def file_ledger(spark: SparkSession, path: str) -> Table:
    """Return the ledger table, with one row per processed object holding its readability and line counts.

    The table is partitioned by the date in the object key, so a batch reads only the partitions for its own keys.
    """
    return Table(spark, path, _LEDGER_SCHEMA, ["key_date"])


def file_transform(
    notices: DataFrame,
    schedule: Schedule,
    fetch: Callable[[DataFrame], DataFrame],
    table_path: str,
    ledger_path: str,
    entry: CatalogTable,
) -> StreamingQuery:
    """Append each notified object's events to the table exactly once, ignoring duplicate notifications.

    This is the lenient path: it loads every event with a parseable timestamp, including duplicates, and fills
    missing fields with defaults. An unreadable object is skipped entirely without affecting the others. ``fetch``
    loads objects by key; :mod:`shoptrail.sources.objects` provides folder-backed and table-backed implementations.
    """
    spark = notices.sparkSession
    table = event_table(spark, table_path)
    ledger = file_ledger(spark, ledger_path)
    entry.define(table.path, table.schema)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        if ledger.committed(batch_name):
            return
        new_keys = filter_unprocessed_keys(batch, ledger)
        with cached(new_keys), cached(_parse_objects(fetch(new_keys))) as lines:
            events = enrich_events(
                fill_defaults(lines.filter(col("event_timestamp").isNotNull()))
            )
            # Write the ledger last, so a batch retried before that write selects the same objects.
            entry.add_partitions(table.append(events, batch_name).partitions)
            metrics = Observation()
            ledger.append(
                _with_key_date(_summarize_files(lines)).observe(
                    metrics, *_summary_aggregates()
                ),
                batch_name,
            )
        log.info("batch %s: %s", batch_name, metrics.get)

    return start(
        extract_notified_keys(notices).select("object_key"), schedule, process_batch
    )


def filter_unprocessed_keys(keys: DataFrame, ledger: Table) -> DataFrame:
    """Return the distinct ``object_key`` values that are not yet in the ledger."""
    return filter_new_rows(
        keys.distinct(),
        ledger.read(ledger.partitions_of(_with_key_date(keys))),
        "object_key",
    )


def _with_key_date(objects: DataFrame) -> DataFrame:
    return objects.withColumn("key_date", parse_partition_date("object_key"))


def _parse_objects(objects: DataFrame) -> DataFrame:
    readable = col("text_bytes").isNotNull().alias("readable")
    return parse_lines(read_object_lines(objects)).select(
        "object_key", readable, "line_status", *EVENT_COLUMNS
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("object_key", "readable").agg(
        count("event_timestamp").alias("records"),
        count_if(has_status(CORRUPT_LINE)).alias("corrupt_lines"),
        count_if(is_event() & col("event_timestamp").isNull()).alias("undated_events"),
    )


def _summary_aggregates() -> list[Column]:
    sums = (
        F.sum(name).alias(name)
        for name in ("records", "corrupt_lines", "undated_events")
    )
    return [
        count("*").alias("files"),
        count_if(~col("readable")).alias("unreadable_files"),
        *sums,
    ]
