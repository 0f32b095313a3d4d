"""Lenient and strict batch loads of the full raw zone into the event table.

Both deduplicate by event id and insert only ids that are not yet in the table. Reruns are therefore
idempotent, and events stay in the table after their raw files expire. A file with invalid gzip or
UTF-8 data is skipped entirely and recorded in the quarantine table as ``UNREADABLE``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, count_if, lit, when

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.functions.object_keys import build_partition_path
from shoptrail.functions.rules import UNREADABLE
from shoptrail.jobs.quarantine import (
    append_to_quarantine,
    quarantine_columns,
    quarantine_table,
)
from shoptrail.operators.dedup import deduplicate_events, filter_new_rows
from shoptrail.operators.transform import enrich_events
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.session import defaulting
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.lines import BLANK_LINE, has_status, is_valid, parse_lines
from shoptrail.sources.raw_zone import read_lines
from shoptrail.sources.scratch import spooled
from shoptrail.sources.tables import event_table

log = logging.getLogger(__name__)

# Spark's default file open cost of 4 MB far exceeds any raw file, so the largest files would all go to one task.
_LOW_FILE_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class LoadReport:
    """Counts of the ``received`` lines by outcome. Events already in the table count as duplicates."""

    received: int
    blank: int
    quarantined: int
    duplicates: int
    loaded: int
    unreadable_files: int = 0


def batch_transform(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    quarantine_path: str,
    entry: CatalogTable | None = None,
) -> LoadReport:
    """Load every event that has an id and a parseable timestamp, ignoring other validation failures."""
    return _run_load(
        spark,
        raw_path,
        table_path,
        quarantine_path,
        entry,
        has_timestamp_and_keys("event_id"),
    )


def validated_load(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    quarantine_path: str,
    entry: CatalogTable | None = None,
) -> LoadReport:
    """Load the events that pass all six validation rules. An invalid duplicate never replaces a valid event."""
    return _run_load(spark, raw_path, table_path, quarantine_path, entry, is_valid())


def _run_load(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    quarantine_path: str,
    entry: CatalogTable | None,
    accept_condition: Column,
) -> LoadReport:
    table = event_table(spark, table_path)
    quarantine = quarantine_table(spark, quarantine_path)
    observation = Observation()
    classified_df = _classify_lines(
        read_lines(spark, raw_path), accept_condition
    ).observe(
        observation,
        count_if("readable").alias("received"),
        count_if("accepted").alias("accepted"),
        count("errors").alias("rejected"),
        count_if(~col("readable")).alias("unreadable"),
        collect_set(
            when(
                col("errors").isNotNull(), build_partition_path(quarantine.partition_by)
            )
        ).alias("dates"),
    )
    # Parse the raw zone once and materialize the result to files, which survive executor loss.
    with defaulting(spark, _LOW_FILE_OPEN_COST_CONF), spooled(
        classified_df, "parsed"
    ) as lines_df:
        metrics = observation.get
        accepted_df = lines_df.filter("accepted")
        rejected_df = lines_df.dropna(subset="errors").select(*quarantine.schema.names)
        new_events_df = filter_new_rows(
            deduplicate_events(accepted_df), table.read(), keys=accepted_df
        )
        commit, _ = run_concurrently(
            spark,
            lambda: table.append(enrich_events(new_events_df)),
            lambda: append_to_quarantine(
                quarantine, rejected_df, "source_file", metrics["dates"]
            ),
        )
    if entry:
        entry.register(table.path, table.schema)
    quarantined_count = metrics["rejected"] - metrics["unreadable"]
    report = LoadReport(
        received=metrics["received"],
        blank=metrics["received"] - metrics["accepted"] - quarantined_count,
        quarantined=quarantined_count,
        duplicates=metrics["accepted"] - commit.rows,
        loaded=commit.rows,
        unreadable_files=metrics["unreadable"],
    )
    log.info("loaded %s into %s: %s", raw_path, table_path, report)
    return report


def _classify_lines(lines_df: DataFrame, accept_condition: Column) -> DataFrame:
    """Parse each line into event columns and an ``accepted`` flag, plus quarantine columns for rejected lines."""
    is_readable = col("readable")
    is_rejected = ~is_readable | ~(accept_condition | has_status(BLANK_LINE))
    errors = when(~is_readable, array(lit(UNREADABLE))).when(is_rejected, col("errors"))
    parsed_df = parse_lines(lines_df).withColumns(
        {"errors": errors, "line_text": when(is_rejected, col("line_text"))}
    )
    quarantine_cols = quarantine_columns("source_file", col("arrival_date"))
    return parsed_df.select(
        *EVENT_COLUMNS,
        is_readable,
        accept_condition.alias("accepted"),
        *quarantine_cols
    )
