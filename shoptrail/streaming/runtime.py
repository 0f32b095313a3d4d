"""Helpers for starting streaming jobs with micro-batch names that are stable across restarts.

None of the jobs drop late rows. State is stored in one of two places. Running totals per key use streaming
aggregations, where a batch updates only its own keys. State that depends on the order of a key's events is stored
in a table, where a hot key can be split across tasks. Appends are committed under the batch name, which makes
replaying a batch idempotent.
"""

import threading
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import defaulting, overriding

TRIGGER_INTERVAL_SECONDS = 60

# Use RocksDB because state never expires and would outgrow the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MICRO_BATCH_CONF = {
    # Spark disables AQE for stateful streams, but a batch's joins and writes need it to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    # Batches are cached only briefly, and compression would cost as much as parsing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# A query copies the session config on startup, so concurrent starts must not modify it at the same time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings. With ``catch_up``, the query stops after processing available data."""

    checkpoint: str
    catch_up: bool = False
    interval_seconds: int = TRIGGER_INTERVAL_SECONDS


def read_arrival_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    schedule: Schedule,
    batch_handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch, batch_name)`` for each micro-batch.

    A replayed batch keeps its original name. Spark commits aggregation state as the rows are consumed,
    so ``batch_handler`` must consume all of an aggregation's rows.
    """
    # Batch IDs reset with a new checkpoint, so prefix them with the query ID, which is unique to the checkpoint.
    query_id: Future[str] = Future()

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with overriding(batch.sparkSession, _MICRO_BATCH_CONF):
            batch_handler(batch, f"{query_id.result()}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    if schedule.catch_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")

    spark = stream.sparkSession
    with _START_LOCK, defaulting(spark, _default_stream_conf(spark)):
        query = writer.start(checkpointLocation=schedule.checkpoint)
    query_id.set_result(query.id)
    return query


def _default_stream_conf(spark: SparkSession) -> dict[str, str]:
    context = spark.sparkContext
    if not context.master.startswith("local"):
        return _ROCKSDB_STATE_CONF
    # Each state partition adds overhead to every batch, and Spark's default of 200 is excessive in local mode.
    return _ROCKSDB_STATE_CONF | {
        "spark.sql.shuffle.partitions": str(context.defaultParallelism)
    }
