"""Migration of legacy files with inconsistent partition layouts and column types to the documented schema.

Some files use unpadded partition values; others nest event date partitions under arrival date partitions. They store
the timestamp as a string, the quantity as int or bigint and the hour as a number or a string, so schema merging fails.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    map_from_arrays,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.operators.transform import enrich_events
from shoptrail.schema import EVENT_SCHEMA, TABLE_SCHEMA
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.tables import Table

log = logging.getLogger(__name__)

_EXPECTED_PARTITION_LAYOUT = "year=NNNN/month=NN/day=NN"
# Read types compatible with every legacy file. The hour and the other derived columns are recomputed.
_READ_TYPE_OVERRIDES = {"event_timestamp": "string", "quantity": "bigint"}


def read_legacy_events(spark: SparkSession, path: str) -> DataFrame:
    """Read all events under ``path``, cast them to the documented types and add a ``source_folder`` column.

    Timestamps without a time zone are treated as UTC. A failed cast raises an error instead of producing a null.
    """
    read_types = {
        field.name: field.dataType.simpleString() for field in EVENT_SCHEMA
    } | _READ_TYPE_OVERRIDES
    schema = ", ".join(f"{name} {data_type}" for name, data_type in read_types.items())
    raw_ts = col("event_timestamp")
    ts_with_zone = when(raw_ts.rlike(r"(Z|[+-]\d\d:\d\d)$"), raw_ts).otherwise(
        concat(raw_ts, lit("Z"))
    )
    return (
        spark.read.schema(schema)
        .parquet(path, recursiveFileLookup=True)
        .withColumns(
            {
                "event_timestamp": ts_with_zone.cast("timestamp"),
                "quantity": col("quantity").cast("int"),
                "source_folder": regexp_replace("_metadata.file_path", "/[^/]*$", ""),
            }
        )
    )


def detect_schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """Report column types and partition layouts that differ from the documented ones.

    Each row has the ``folder``, the ``subject`` (a column name, or "folder" for the partition layout), and the
    ``found`` and ``documented`` values.
    """

    # Nested so that it is pickled by value. Spark only exposes the merged schema, not each file's own.
    def read_column_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, content in zip(batch["folder"].to_pylist(), batch["content"]):
                file_schema = pq.read_schema(pa.BufferReader(content.as_buffer()))
                data_types = [
                    from_arrow_type(field.type).simpleString() for field in file_schema
                ]
                yield pa.record_batch(
                    {
                        "folder": [folder] * len(data_types),
                        "subject": file_schema.names,
                        "found": data_types,
                    }
                )

    root = Folder(spark, path).path
    folder = regexp_replace(substr("path", lit(len(root) + 2)), "/?[^/]*$", "").alias(
        "folder"
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(folder, "content")
    )
    layouts_df = files_df.select(
        "folder", lit("folder"), regexp_replace("folder", r"\d", "N")
    )
    actual_df = (
        files_df.mapInArrow(
            read_column_types, "folder string, subject string, found string"
        )
        .union(layouts_df)
        .distinct()
    )
    expected = {field.name: field.dataType.simpleString() for field in TABLE_SCHEMA} | {
        "folder": _EXPECTED_PARTITION_LAYOUT
    }
    expected_col = map_from_arrays(lit(list(expected)), lit(list(expected.values())))[
        col("subject")
    ]
    return actual_df.withColumn("documented", expected_col).where("found != documented")


def conform(legacy_path: str, target: Table, entry: CatalogTable) -> DataFrame:
    """Write all legacy rows to ``target`` without filtering or deduplication, then register it in the catalog.

    The legacy files are left in place, and a rerun overwrites the previous output. Returns the
    :func:`detect_schema_drift` report.
    """
    commit = target.replace(
        enrich_events(read_legacy_events(target.spark, legacy_path))
    )
    entry.replace(target.path, target.schema)
    log.info(
        "wrote %d rows of %s to %d partitions of %s",
        commit.rows,
        legacy_path,
        len(commit.partitions),
        target.path,
    )
    return detect_schema_drift(target.spark, legacy_path)
