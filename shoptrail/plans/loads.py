"""Batch loads, each run end to end against scratch locations. See :mod:`shoptrail.jobs`."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shoptrail.functions.events import is_event_type
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.jobs import (
    batch_load,
    end_to_end,
    evolution,
    incremental,
    quarantine,
    reprocess,
    requeue,
)
from shoptrail.operators.screen import with_bloom_filter_flag
from shoptrail.plans.workspace import Workspace
from shoptrail.schema import SEARCH, SEARCH_COLUMNS
from shoptrail.sources.inputs import read_lines_for_parsing, raw_lines, shop_events
from shoptrail.sources.lines import Correction
from shoptrail.sources.raw_zone import land_lines
from shoptrail.sources.tables import event_table

# Arrival time cutoff between the first and second run, for loads that run twice.
SECOND_RUN_START = dt.datetime(2026, 2, 5, tzinfo=dt.UTC)
DEVICE_TYPE_CORRECTION = Correction("device_type", "phone", "mobile")


def batch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines as gzip files, load them leniently, and return the event table."""
    workspace = Workspace(spark, "batch")
    raw_path, table_path, quarantine_path = map(
        workspace.path, ("raw", "events", "quarantine")
    )
    land_lines(raw_lines(spark, data_dir), raw_path)
    batch_load.batch_transform(spark, raw_path, table_path, quarantine_path)
    return event_table(spark, table_path).read()


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines as gzip files, load the valid events, and return the registered table."""
    workspace = Workspace(spark, "validated")
    raw_path, table_path, quarantine_path = map(
        workspace.path, ("raw", "events", "quarantine")
    )
    catalog_table = workspace.catalog_entry()
    land_lines(raw_lines(spark, data_dir), raw_path)
    batch_load.validated_load(
        spark, raw_path, table_path, quarantine_path, catalog_table
    )
    return catalog_table.read()


def raw_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw lines to the stored daily revenue report."""
    workspace = Workspace(spark, "flow")
    lines = raw_lines(spark, data_dir)
    return end_to_end.raw_to_daily_revenue(
        lines, "all-lines", workspace.root, workspace.catalog_entry()
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt and invalid lines with their errors, masking addresses, and return the quarantine table."""
    table = quarantine.quarantine_table(
        spark, Workspace(spark, "quarantine").path("quarantine")
    )
    quarantine.quarantine_lines(read_lines_for_parsing(spark, data_dir), table)
    return table.read().select("line_id", "arrival_date", "errors", "masked_text")


def incremental_merge(
    spark: SparkSession, data_dir: str, split: dt.datetime = SECOND_RUN_START
) -> DataFrame:
    """Merge the raw lines into the event table in two bookmarked runs, and count rows per date and run."""
    workspace = Workspace(spark, "incremental")
    table = workspace.store_events(shop_events(spark, data_dir))
    lines = read_lines_for_parsing(spark, data_dir)
    bookmark = incremental.Bookmark(spark, workspace.path("bookmark"))

    # Reads list their files eagerly and these runs are append-only, so each read is a stable snapshot.
    snapshots = {"rows_before": table.read()}
    incremental.incremental_load(lines, table, bookmark, until=split)
    snapshots["rows_between"] = table.read()
    incremental.incremental_load(lines, table, bookmark)
    snapshots["rows_after"] = table.read()

    labelled_dfs = (
        df.select("date", lit(name).alias("snapshot")) for name, df in snapshots.items()
    )
    return (
        reduce(lambda acc, df: acc.union(df), labelled_dfs)
        .groupBy("date")
        .agg(*(count_if(col("snapshot") == name).alias(name) for name in snapshots))
        .selectExpr(
            "date AS event_date",
            "rows_before",
            "rows_between - rows_before AS inserted_first",
            "rows_after - rows_between AS inserted_second",
            "rows_after",
        )
    )


def reprocess_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw events into the event table, and count kept, updated and inserted rows per date."""
    table = Workspace(spark, "reprocess").store_events(shop_events(spark, data_dir))
    upsert_outcomes = reprocess.reprocess_upsert(
        read_lines_for_parsing(spark, data_dir), table
    )

    def count_rows_with_origin(origin: str) -> Column:
        return sum_or_zero(when(col("origin") == origin, col("rows"))).alias(
            f"{origin}_rows"
        )

    # Rows ruled out by the Bloom filter are aggregated by date only, so their IDs are never shuffled.
    return (
        with_bloom_filter_flag(table.read(), upsert_outcomes, "event_id", "may_be_raw")
        .groupBy(when(col("may_be_raw"), col("event_id")).alias("event_id"), "date")
        .agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))
        .join(upsert_outcomes, "event_id", "left")
        .fillna("kept", ["origin"])
        .groupBy(col("date").alias("event_date"))
        .agg(
            *map(count_rows_with_origin, ("kept", "updated", "inserted")),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def schema_evolution_load(
    spark: SparkSession, data_dir: str, split: dt.datetime = SECOND_RUN_START
) -> DataFrame:
    """Load the raw lines, adding the search columns from ``split`` onward, and summarise the table per date."""
    workspace = Workspace(spark, "evolution")
    table = event_table(spark, workspace.path("events"))
    catalog_table = workspace.catalog_entry()
    lines = read_lines_for_parsing(spark, data_dir)
    is_before_split = col("arrived_at") < split
    evolution.append_with_columns(
        lines.filter(is_before_split), table, catalog_table, (), "without-search"
    )
    evolution.append_with_columns(
        lines.filter(~is_before_split),
        table,
        catalog_table,
        SEARCH_COLUMNS,
        "with-search",
    )
    return (
        catalog_table.read()
        .groupBy(col("date").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_event_type(SEARCH)).alias("searches"),
            count("search_query").alias("rows_with_query"),
            F.sum("search_results_count").alias("results_total"),
        )
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, correction: Correction = DEVICE_TYPE_CORRECTION
) -> DataFrame:
    """Load the raw lines strictly, correct and replay the quarantined ones, and return each one's outcome."""
    workspace = Workspace(spark, "requeue")
    lines = read_lines_for_parsing(spark, data_dir)
    table = event_table(spark, workspace.path("events"))
    quarantine_table = quarantine.quarantine_table(spark, workspace.path("quarantine"))
    incremental.insert_new_events(lines, table)
    quarantine.quarantine_lines(lines, quarantine_table)
    return requeue.replay_quarantine(
        quarantine_table, table, workspace.catalog_entry(), correction
    )
