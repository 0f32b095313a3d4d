"""Schema discovery and partition repair to keep the catalog in sync with the data files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, str_to_map, when

from shoptrail.functions.object_keys import build_partition_path
from shoptrail.schema import PARTITION_COLUMNS, TABLE_SCHEMA
from shoptrail.sources.catalog import CatalogTable, list_tables
from shoptrail.sources.tables import discover_schema

log = logging.getLogger(__name__)


def crawl(path: str, entry: CatalogTable, *, from_scratch: bool = False) -> None:
    """Create or update the catalog table and all of its partitions from the Parquet files under ``path``.

    ``from_scratch`` drops the catalog entry first, which fixes an entry that no longer matches its files.
    Falls back to ``TABLE_SCHEMA`` if there are no files to infer a schema from.
    """
    schema = discover_schema(entry.spark, path, PARTITION_COLUMNS) or TABLE_SCHEMA
    if from_scratch:
        entry.drop()
    entry.register(path, schema)
    log.info(
        "crawled %s; %s now holds %s",
        path,
        entry.database,
        list_tables(entry.spark, entry.database),
    )


def partition_summary(entry: CatalogTable) -> DataFrame:
    """Return the row count and event time range of each registered partition, read through the catalog table."""
    stats_df = (
        entry.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        .withColumn("folder", build_partition_path())
        .drop(*PARTITION_COLUMNS)
    )
    partition_values = str_to_map("folder", lit("/"), lit("="))
    registered_df = entry.partitions().withColumns(
        {name: partition_values[name] for name in PARTITION_COLUMNS}
    )
    return registered_df.join(stats_df, "folder", "left").fillna(0, ["row_count"])


def repair_partitions(
    entry: CatalogTable, registered_df: DataFrame | None = None
) -> DataFrame:
    """Register partitions missing from the catalog, and report each ``folder`` as added, kept or stale.

    ``registered_df`` lists the previously registered partitions and defaults to the catalog's own list.
    Stale partitions have no data; they are reported but not dropped. Paths are compared as exact strings,
    so ``month=1`` does not match ``month=01``.
    """
    registered_df = entry.partitions() if registered_df is None else registered_df
    entry.recover_partitions()
    partitions_df = entry.row_counts().join(
        registered_df.select("folder", lit(True).alias("on_record")), "folder", "full"
    )
    outcome = (
        when(col("row_count").isNull(), "stale")
        .when(col("on_record"), "kept")
        .otherwise("added")
    )
    return partitions_df.select(
        "folder",
        outcome.alias("outcome"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )
