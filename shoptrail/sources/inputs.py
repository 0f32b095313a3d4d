"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from shoptrail.schema import EVENT_SCHEMA

INPUT_SCHEMAS = {
    # Stored events with their arrival timestamps.
    "shop_events": StructType(
        [*EVENT_SCHEMA, StructField("arrived_at", TimestampType())]
    ),
    # The raw event stream, one row per line.
    "raw_lines": "line_id bigint, arrived_at timestamp, line_text string",
    # Raw zone objects with their full contents.
    "raw_files": "object_key string, delivered_at timestamp, file_bytes binary",
    # Notifications of new raw objects, with URL-encoded keys.
    "file_notices": "notice_id bigint, sent_at timestamp, object_keys array<string>",
    # Run log of the per-file transform.
    "transform_runs": "run_id bigint, notice_id bigint, started_at timestamp, duration_ms int, run_status string",
    # Object store listing, excluding the raw zone.
    "stored_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    # Event table partitions registered in the catalog.
    "catalog_partitions": "folder string, registered_at timestamp",
    # Run log of SQL reports. May contain duplicate records for a run.
    "report_runs": (
        "query_id bigint, report_name string, started_at timestamp, duration_ms int, bytes_scanned bigint, "
        "partitions_read int, partitions_total int, run_status string"
    ),
    # Run log of crawls and batch loads.
    "job_runs": (
        "job_run_id bigint, job_name string, started_at timestamp, duration_ms int, workers int, run_status string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events, without the derived date and revenue columns."""
    return read_input(spark, data_dir, "shop_events")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of the event stream."""
    return read_input(spark, data_dir, "raw_lines")


def read_lines_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines with at least one partition per core, repartitioning only if the scan has fewer.

    Spark sizes scan partitions by compressed bytes, which is a poor proxy for parsing cost.
    """
    lines = raw_lines(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines
        if lines.rdd.getNumPartitions() >= num_cores
        else lines.repartition(num_cores, "line_id")
    )


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone objects, including their binary contents."""
    return read_input(spark, data_dir, "raw_files")
