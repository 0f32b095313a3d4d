"""Table, catalog and storage maintenance plans, each run on a scratch copy. See :mod:`shoptrail.jobs`."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from shoptrail.functions.instants import utc_date
from shoptrail.functions.numbers import ceil_div, sum_or_zero
from shoptrail.functions.object_keys import build_partition_path
from shoptrail.jobs import (
    compaction,
    crawl,
    erasure,
    incremental,
    rebuild,
    retention,
    scrub,
)
from shoptrail.operators.distinct import count_distinct_ids
from shoptrail.operators.layout import assign_tasks
from shoptrail.operators.transform import enrich_events
from shoptrail.plans.workspace import Workspace
from shoptrail.schema import PARTITION_COLUMNS
from shoptrail.sources.inputs import (
    read_lines_for_parsing,
    raw_files,
    raw_lines,
    read_input,
    shop_events,
)
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, event_table
from shoptrail.streaming.load import stream_load
from shoptrail.streaming.runtime import Schedule, read_arrival_stream

RETENTION_AS_OF = dt.datetime(2026, 2, 2, tzinfo=dt.UTC)
ERASED_USERS = ("user_1", "user_17", "anon_17")
# Arrival dates whose events were written by the per-file loader rather than the batch loader.
_PER_FILE_DATES = (dt.date(2026, 1, 5), dt.date(2026, 1, 16))
_ROWS_PER_APPEND_TASK = 1_000_000


def catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the event table's date partitions, drop the table and recrawl; return the registered partitions."""
    workspace = Workspace(spark, "crawl")
    table = workspace.store_events(_load_dated_events(spark, data_dir))
    catalog_table = workspace.catalog_entry()
    crawl.crawl(table.path, catalog_table)
    crawl.crawl(table.path, catalog_table, from_scratch=True)
    return crawl.partition_summary(catalog_table)


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a table seeded from ``catalog_partitions``; report each partition as added, kept or stale."""
    workspace = Workspace(spark, "repair")
    table = workspace.store_events(_load_dated_events(spark, data_dir))
    catalog_table = workspace.catalog_entry()
    registered_df = read_input(spark, data_dir, "catalog_partitions").select("folder")
    catalog_table.define(table.path, table.schema)
    catalog_table.add_partitions(folder for (folder,) in registered_df.collect())
    return crawl.repair_partitions(catalog_table, registered_df)


def rebuild_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table without filler rows or duplicates, and read it back through the catalog."""
    workspace = Workspace(spark, "rebuild")
    target = event_table(spark, workspace.path("events"))
    catalog_table = workspace.catalog_entry()
    rebuild.rebuild_event_table(
        shop_events(spark, data_dir),
        target,
        workspace.path("quarantine"),
        catalog_table,
    )
    return catalog_table.read()


def compact_partitions(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by daily appends, and return row and file counts per partition."""
    table = _write_daily_appends(
        _load_dated_events(spark, data_dir), Workspace(spark, "compact").path("events")
    )
    files_before_df = compaction.compact(table, target_bytes).selectExpr(
        "folder", "files AS files_before"
    )
    files_after_df = compaction.file_stats(table).selectExpr(
        "folder", "files AS files_after"
    )
    return (
        table.read()
        .groupBy(col("date").alias("event_date"), *PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
            count_distinct(utc_date("arrived_at")).alias("arrival_dates"),
        )
        .withColumn("folder", build_partition_path())
        .join(files_before_df, "folder")
        .join(files_after_df, "folder")
        .drop("folder", *PARTITION_COLUMNS)
    )


def scrub_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored events with masked URLs, and return the rows whose URL changed."""
    events = enrich_events(shop_events(spark, data_dir), "arrived_at")
    return scrub.scrub_page_urls(events, Workspace(spark, "scrub").path("events"))


def expire_objects(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = RETENTION_AS_OF
) -> DataFrame:
    """Apply retention at ``as_of`` to a working copy of the raw zone, and return the expired objects."""
    objects = raw_files(spark, data_dir)
    listing = read_input(spark, data_dir, "stored_objects")
    result, _ = retention.expire_objects(
        objects, listing, as_of, Workspace(spark, "retention").root
    )
    return result.expired


def retain_partitions(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = RETENTION_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Drop event partitions older than ``days`` days from the catalog, and list all partitions."""
    catalog_table = Workspace(spark, "retain").register_events(
        shop_events(spark, data_dir)
    )
    return retention.apply_partition_retention(catalog_table, as_of.date(), days)


def shared_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream, merge, stream, compact, expire and merge again on one table; count rows per date after each stage."""
    workspace = Workspace(spark, "lifecycle")
    lines = read_lines_for_parsing(spark, data_dir)
    table = workspace.store_events(_load_dated_events(spark, data_dir))
    catalog_table = workspace.catalog_entry()
    arrived_before = {
        day: col("arrived_at") < dt.datetime(2026, 2, day, tzinfo=dt.UTC)
        for day in (3, 6, 10)
    }

    def run_stream_load(arrivals: DataFrame) -> None:
        arrivals.write.mode("append").parquet(
            workspace.path("arrivals"), compression="zstd"
        )
        stream_df = read_arrival_stream(
            spark, workspace.path("arrivals"), arrivals.schema
        )
        stream_config = Schedule(workspace.path("checkpoint"), catch_up=True)
        stream_load(
            stream_df, stream_config, table, workspace.path("quarantine"), catalog_table
        ).awaitTermination()

    stages = (
        lambda: run_stream_load(lines.filter(arrived_before[3])),
        lambda: incremental.insert_new_events(lines.filter(arrived_before[6]), table),
        lambda: run_stream_load(lines.filter(~arrived_before[3] & arrived_before[10])),
        lambda: compaction.compact(table),
        lambda: catalog_table.retire_before(
            dt.date(2026, 2, 13) - dt.timedelta(days=30)
        ),
        lambda: incremental.insert_new_events(lines, table),
    )
    stage_counts = []
    for stage_no, stage in enumerate(stages, 1):
        stage()
        catalog_table.register(table.path, table.schema)
        counts_df = count_distinct_ids(
            catalog_table.read().withColumnRenamed("date", "event_date"),
            ["event_date"],
            "event_id",
        )
        stage_counts.append(
            materialize(counts_df.select(lit(stage_no).alias("stage_no"), "*"), "stage")
        )
    return reduce(lambda acc, df: acc.union(df), stage_counts)


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ERASED_USERS
) -> DataFrame:
    """Erase users from the event table and the raw zone; return row counts per partition before and after."""
    workspace = Workspace(spark, "erase")
    table = workspace.store_events(shop_events(spark, data_dir))
    raw_zone = RawZone(spark, workspace.path("raw"))
    raw_zone.land(raw_lines(spark, data_dir))

    def count_partition_rows(count_col: str) -> DataFrame:
        table_df = table.read().selectExpr("'table' AS area", "date AS folder_date")
        raw_df = raw_zone.read().selectExpr("'raw'", "arrival_date")
        return (
            table_df.union(raw_df)
            .groupBy(*table_df.columns)
            .agg(count("*").alias(count_col))
        )

    counts_before_df = materialize(count_partition_rows("rows_before"), "before")
    users_df = spark.createDataFrame(
        [(user_id,) for user_id in user_ids], "user_id string"
    )
    erasure.erase_from_table(table, users_df)
    erasure.erase_from_raw_zone(raw_zone, users_df)
    return (
        counts_before_df.unionByName(
            count_partition_rows("rows_after"), allowMissingColumns=True
        )
        .groupBy("area", "folder_date")
        .agg(*(sum_or_zero(name).alias(name) for name in ("rows_before", "rows_after")))
        .selectExpr(
            "area",
            "folder_date",
            "rows_before",
            "rows_before - rows_after AS rows_erased",
            "rows_after",
        )
    )


def _load_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir).filter(col("event_timestamp").isNotNull())


def _write_daily_appends(events: DataFrame, path: str) -> Table:
    """Write the event table in a single pass, with separate files per arrival date to simulate daily appends."""
    df = enrich_events(events, "arrived_at")
    arrival_date = utc_date("arrived_at").cast("string")
    task_counts = dict(
        df.groupBy(arrival_date)
        .agg(ceil_div(count("*"), _ROWS_PER_APPEND_TASK))
        .collect()
    )
    table = Table(events.sparkSession, path, df.schema, PARTITION_COLUMNS)
    table.append(
        assign_tasks(
            df,
            arrival_date,
            task_counts,
            ["_metadata.file_name", "_metadata.row_index"],
        ),
        arranged=True,
    )
    return table
