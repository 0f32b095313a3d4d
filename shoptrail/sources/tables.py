"""Partitioned Snappy Parquet tables with support for append, merge and partition overwrite."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.object_keys import build_partition_path
from shoptrail.schema import PARTITION_COLUMNS, TABLE_SCHEMA
from shoptrail.session import defaulting
from shoptrail.sources.commits import Commit, Committer
from shoptrail.sources.scratch import cached

# Enough shuffle partitions that table partitions rarely share one. AQE coalesces and splits them by actual size.
_SLOTS_PER_PARTITION = 1000
_NO_SHUFFLE_WRITE_CONF = {
    # A task with few output partitions writes to all of them concurrently. With more, it first sorts its rows by
    # partition, and the small input split size lets that sort fit in memory.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class Table:
    """Writer-side access to a Parquet table. The files remain queryable by any Parquet reader.

    Every write takes an optional ``commit`` name. Reusing an already committed name is a
    no-op, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self._committer = Committer(spark, path, len(self.partition_by))
        self.path = self._committer.folder.path

    def recover(self) -> None:
        """Complete a write interrupted in an earlier run. Reads and writes do this automatically."""
        self._committer.recover()

    def committed(self, commit: str | None) -> Commit | None:
        """Return the commit record with this name, or None if there is none."""
        return self._committer.find(commit)

    def read(
        self, partitions: Sequence[str] | None = None, *, added_columns: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions.

        With ``added_columns``, also read columns that exist in the files but not in the declared schema.
        Rewrites use this to avoid dropping them.
        """
        self.recover()
        folder = self._committer.folder
        partition_dirs = [""] if partitions is None else partitions
        paths = [folder.path_of(name) for name in partition_dirs if folder.exists(name)]
        schema = self.schema
        if added_columns and paths:
            file_schema = (
                discover_schema(self.spark, self.path, self.partition_by, paths) or []
            )
            schema = StructType(
                [
                    *schema,
                    *(field for field in file_schema if field.name not in schema.names),
                ]
            )
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*(f"`{name}`" for name in schema.names))

    def size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        return self._committer.folder.size(partition)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition paths for these rows: at most one per date or hash bucket."""
        partition_paths = (
            rows.select(*self.partition_by)
            .distinct()
            .select(build_partition_path(self.partition_by))
        )
        return sorted(path for (path,) in partition_paths.collect())

    def append(
        self, rows: DataFrame, commit: str | None = None, *, arranged: bool = False
    ) -> Commit:
        """Append the rows. Set ``arranged`` to skip the rebalance when they are already partitioned for writing."""
        return self._committer.commit(self._writer(rows, arranged), commit)

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[str] | None = None,
        commit: str | None = None,
        *,
        arranged: bool = False,
    ) -> Commit:
        """Overwrite the given partitions, or the whole table. ``rows`` may be derived from this table."""
        return self._committer.commit(
            self._writer(rows, arranged), commit, replacing=partitions
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit: str | None = None,
    ) -> Commit:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        if existing_commit := self.committed(commit):
            return existing_commit
        with cached(changes):
            partitions = self.partitions_of(changes)
            return self.replace(
                merge_fn(self.read(partitions), changes), partitions, commit
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        commit: str | None = None,
        *,
        deleted: str | None = None,
    ) -> Commit:
        """Upsert rows by ``keys``, matching only within the affected partitions.

        Rows whose ``deleted`` column is true are tombstones: they delete the existing row and are not inserted.
        """

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            upserts = (
                changes.filter(~col(deleted)).drop(deleted) if deleted else changes
            )
            join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
            return existing.join(changes, join_condition, "left_anti").unionByName(
                upserts
            )

        return self.merge(rows, apply_changes, commit)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows so that a small partition is written as one file and a large one is split across tasks."""
        hint_args = (
            (_SLOTS_PER_PARTITION, *self.partition_by) if self.partition_by else ()
        )
        return rows.hint("rebalance", *hint_args)

    def _writer(self, rows: DataFrame, arranged: bool) -> Callable[[str], int]:
        def write(path: str) -> int:
            output_df = rows if arranged else self.arrange(rows)
            observation = Observation()
            observed_df = output_df.observe(observation, count("*").alias("rows"))
            observed_df.write.partitionBy(*self.partition_by).parquet(
                path, compression="snappy"
            )
            return observation.get["rows"]

        return write


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the enriched events table, partitioned by event time as ``year=YYYY/month=MM/day=DD``."""
    return Table(spark, path, TABLE_SCHEMA, PARTITION_COLUMNS)


def no_shuffle_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager with Spark settings that keep shuffle-free writes from spilling."""
    return defaulting(spark, _NO_SHUFFLE_WRITE_CONF)


def row_position_hash(df: DataFrame) -> Column:
    """Hash the file path and row index of rows from :meth:`Table.read`, which distinguishes even exact duplicates."""
    return (
        xxhash64("_metadata.file_path", "_metadata.row_index")
        if df.inputFiles()
        else lit(0)
    )


def discover_schema(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partition_paths: Sequence[str] = (),
) -> StructType | None:
    """Return the merged file schema followed by the partition columns as strings, or None if there are no files."""
    reader = spark.read.option("mergeSchema", "true").option("basePath", path)
    try:
        merged_schema = reader.parquet(*(partition_paths or [path])).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    data_fields = [field for field in merged_schema if field.name not in partition_by]
    return StructType(
        [*data_fields, *(StructField(name, StringType()) for name in partition_by)]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from unions and joins."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
