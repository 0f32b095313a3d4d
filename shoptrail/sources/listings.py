"""Object store listings with ``object_key``, ``size_bytes`` and ``modified_at`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, substr, substring_index

from shoptrail.sources.filesystem import Folder

RAW_AREA = "raw"
RAW_RETENTION_DAYS = 30
RESULT_RETENTION_DAYS = 7


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the data files under ``path``, keyed by relative path, without reading their contents."""
    root = Folder(spark, path).path
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    return files.select(
        substr("path", lit(len(root) + 2)).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def list_objects(objects: DataFrame) -> DataFrame:
    """Build a listing from a DataFrame of raw objects and their contents."""
    return objects.select(
        "object_key",
        octet_length("file_bytes").cast("long").alias("size_bytes"),
        col("delivered_at").alias("modified_at"),
    )


def build_inventory(raw_listing: DataFrame, other_listing: DataFrame) -> DataFrame:
    """Union both listings, adding ``in_raw_zone`` and ``area`` (``raw``, or the key's top-level prefix)."""
    raw_df = raw_listing.withColumns({"area": lit(RAW_AREA), "in_raw_zone": lit(True)})
    other_df = other_listing.withColumns(
        {"area": substring_index("object_key", "/", 1), "in_raw_zone": lit(False)}
    )
    return raw_df.unionByName(other_df)
