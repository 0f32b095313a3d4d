"""Compaction of the small files that appends leave in each partition."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from shoptrail.functions.numbers import ceil_div
from shoptrail.functions.object_keys import build_partition_path
from shoptrail.operators.layout import assign_tasks
from shoptrail.session import overriding
from shoptrail.sources.listings import list_folder
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, no_shuffle_write_conf

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Limit the query plan size: each partition compacted without a shuffle adds a scan to the write's plan.
_PARTITIONS_PER_WRITE = 200
# Spark would otherwise run a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def file_stats(table: Table) -> DataFrame:
    """Return the ``files`` and ``bytes`` totals per partition ``folder``, from a listing that opens no files."""
    partition_path = substring_index("object_key", "/", len(table.partition_by))
    return (
        list_folder(table.spark, table.path)
        .groupBy(partition_path.alias("folder"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each partition that has more files than its size requires, leaving the rows unchanged.

    Old files are removed from a partition only after all replacements are written. Returns the
    :func:`file_stats` from before compaction.
    """
    table.recover()
    stats_df = materialize(file_stats(table), "files")
    targets_df = stats_df.withColumn("tasks", ceil_div(col("bytes"), target_bytes))
    file_counts = dict(
        targets_df.filter(col("files") > col("tasks"))
        .select("folder", "tasks")
        .collect()
    )
    single_file_partitions = sorted(
        partition for partition, count in file_counts.items() if count == 1
    )
    for start in range(0, len(single_file_partitions), _PARTITIONS_PER_WRITE):
        _compact_to_single_file(
            table, single_file_partitions[start : start + _PARTITIONS_PER_WRITE]
        )
    if multi_file_counts := {
        partition: count for partition, count in file_counts.items() if count != 1
    }:
        _compact_to_multiple_files(table, multi_file_counts)
    log.info("compacted %d partitions of %s", len(file_counts), table.path)
    return stats_df


def _compact_to_single_file(table: Table, partitions: Sequence[str]) -> None:
    """Rewrite each partition as a single file. One task reads and writes each partition, avoiding a shuffle."""
    df = table.read(partitions, added_columns=True)
    partition_dfs = (
        df.filter(build_partition_path(table.partition_by) == partition).coalesce(1)
        for partition in partitions
    )
    union_df = reduce(lambda left, right: left.union(right), partition_dfs)
    with no_shuffle_write_conf(table.spark), overriding(
        table.spark, _DISABLE_UNION_PARTITIONING_CONF
    ):
        table.replace(union_df, partitions, arranged=True)


def _compact_to_multiple_files(table: Table, file_counts: Mapping[str, int]) -> None:
    """Rewrite each partition as the given number of roughly equal-sized files."""
    df = table.read(list(file_counts), added_columns=True)
    # The source file name and row index distinguish even duplicate rows, and are stable across task retries.
    row_key = (col("_metadata.file_name"), col("_metadata.row_index"))
    table.replace(
        assign_tasks(
            df, build_partition_path(table.partition_by), file_counts, row_key
        ),
        list(file_counts),
        arranged=True,
    )
