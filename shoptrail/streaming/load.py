"""Streaming ingestion of raw lines into the event table."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.jobs.quarantine import quarantine_table, get_rejected_lines
from shoptrail.jobs.reprocess import replace_events
from shoptrail.operators.dedup import filter_new_rows
from shoptrail.operators.transform import enrich_events
from shoptrail.schema import SEARCH_COLUMNS
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.lines import is_corrupt_or_invalid, is_valid, parse_lines
from shoptrail.sources.scratch import cached
from shoptrail.sources.tables import Table
from shoptrail.streaming.runtime import Schedule, read_arrival_stream, start

log = logging.getLogger(__name__)


def stream_load(
    lines: DataFrame,
    schedule: Schedule,
    table: Table,
    quarantine_path: str,
    entry: CatalogTable,
) -> StreamingQuery:
    """Append the first valid record of each event, by ``arrived_at`` and ``line_id``, and quarantine bad lines.

    Deduplication state never expires, so late events are loaded and duplicates are dropped however late they
    arrive. Each batch looks up its IDs in the state store instead of scanning the table, so its cost does not
    grow with the table. Other jobs may write to the table while the stream is stopped: on startup, the stream
    indexes the IDs in files added since the previous start. If lines with the same ``arrived_at`` span batches
    and a lower ``line_id`` comes later, that record replaces the one the stream already wrote.
    """
    spark = lines.sparkSession
    quarantine = quarantine_table(spark, quarantine_path)
    entry.define(table.path, table.schema)
    stored_ids = Table(
        spark,
        f"{schedule.checkpoint}/stored-ids",
        "event_id string, run int, written_at long",
    )
    run_number = _index_stored_ids(table, stored_ids)
    # A replayed batch reuses its original offsets, so the state lacks any IDs indexed since its first attempt.
    pending_id_dfs = (
        [stored_ids.read()] if _has_uncommitted_batch(spark, schedule) else []
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch), cached(_get_first_arrivals(batch)) as first_arrivals:
            correction_count = first_arrivals.filter("corrects").count()
            events = enrich_events(batch.join(first_arrivals, "line_id", "left_semi"))
            if pending_id_dfs:
                existing_ids = pending_id_dfs.pop().join(
                    first_arrivals.filter("corrects"), "event_id", "left_anti"
                )
                events = filter_new_rows(events, existing_ids, keys=first_arrivals)
            write = partial(replace_events, table) if correction_count else table.append
            loaded, quarantined = run_concurrently(
                spark,
                lambda: write(events, batch_name),
                lambda: quarantine.append(get_rejected_lines(batch), batch_name),
            )
        entry.add_partitions(loaded.partitions)
        log.info(
            "batch %s: %d rows written, %d lines quarantined",
            batch_name,
            loaded.rows,
            quarantined.rows,
        )

    # Each batch contains two kinds of rows: the parsed lines, and a running aggregate for each of their event IDs.
    parsed = (
        parse_lines(lines)
        .drop(*SEARCH_COLUMNS)
        .withColumn("line_text", when(is_corrupt_or_invalid(), col("line_text")))
    )
    arrivals = parsed.filter(is_valid()).select(
        "event_id", lit(run_number).alias("run"), _arrival_order().alias("arrival")
    )
    stored_id_stream = read_arrival_stream(spark, stored_ids.path, stored_ids.schema)
    is_line = col("arrival").isNotNull().alias("is_line")
    dedup_state = (
        arrivals.unionByName(stored_id_stream, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count("arrival").alias("copies_ever"),
            F.min("arrival").alias("first_ever"),
            F.min(struct("run", is_line))["is_line"].alias("is_own"),
        )
    )
    return start(
        parsed.unionByName(dedup_state, allowMissingColumns=True),
        schedule,
        process_batch,
        "update",
    )


def _arrival_order() -> Column:
    return struct("arrived_at", "line_id")


def _has_uncommitted_batch(spark: SparkSession, schedule: Schedule) -> bool:
    """Return whether the checkpoint has a batch that started but was not committed."""
    checkpoint = Folder(spark, schedule.checkpoint)
    last_started, last_committed = (
        max(map(int, checkpoint.files(log_dir)), default=-1)
        for log_dir in ("offsets", "commits")
    )
    return last_started > last_committed


def _index_stored_ids(table: Table, stored_ids: Table) -> int:
    """Append the event IDs in the table's new files to ``stored_ids`` under a new run number, and return it."""
    last_run, last_written_at = (
        stored_ids.read().agg(F.max("run"), F.max("written_at")).first()
    )
    run_number = (last_run or 0) + 1
    written_at = unix_micros("_metadata.file_modification_time")
    # A sentinel row with a null ID records the run even if there are no new IDs.
    index_rows = table.spark.sql(
        f"SELECT string(NULL) AS event_id, {run_number} AS run, bigint(NULL) AS written_at"
    )
    if (events := table.read()).inputFiles():
        index_rows = index_rows.union(
            events.filter(written_at >= (last_written_at or 0)).select(
                "event_id", lit(run_number), written_at
            )
        )
    stored_ids.append(index_rows, arranged=True)
    return run_number


def _get_first_arrivals(batch: DataFrame) -> DataFrame:
    """Return the ``event_id`` and ``line_id`` of each event whose earliest record is in this batch.

    Events that another job loaded first are excluded. ``corrects`` is true if an earlier batch contained
    a duplicate, which this record replaces.
    """
    return (
        batch.filter(is_valid() | col("is_own"))
        .groupBy("event_id")
        .agg(
            F.min(when(is_valid(), _arrival_order())).alias("first"),
            F.min("first_ever").alias("first_ever"),
            (count_if(is_valid()) < F.max("copies_ever")).alias("corrects"),
        )
        .filter(col("first") == col("first_ever"))
        .select("event_id", "first.line_id", "corrects")
    )
