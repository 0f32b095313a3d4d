"""Working storage that outlives the loss of an executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import overriding
from shoptrail.sources.filesystem import Folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    folder = _create_folder(spark, label)
    folder.remove_own_at_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so the data is broadcast only
    when it is actually below the broadcast threshold.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_and_free_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but Spark also deletes the upstream shuffle files as soon as the write completes.

    Peak disk usage for a job with several heavy steps is then that of its largest step, not the sum of all steps.
    """
    with overriding(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


@contextmanager
def spooled(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block. The files are deleted on exit."""
    folder = _create_folder(rows.sparkSession, label)
    try:
        yield _written(rows, folder.path)
    finally:
        folder.remove_own()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so Spark's iterative algorithms can truncate their lineage."""
    root = _get_scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def _create_folder(spark: SparkSession, label: str) -> Folder:
    folder = Folder(spark, f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}")
    folder.create()
    return folder


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()
