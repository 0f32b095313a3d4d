"""Backfill a streaming job by replaying stored rows in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.numbers import floor_div
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.streaming.runtime import Schedule, read_arrival_stream


def replay(
    rows: DataFrame,
    job: Callable[[DataFrame, Schedule], StreamingQuery],
    order: str = "arrived_at",
    parts: int = 2,
) -> None:
    """Split the rows into ``parts`` equal time ranges of the ``order`` column and run ``job`` on each in turn.

    The job restarts from the same checkpoint for each range, so only persisted state carries over.
    Rows with the same timestamp stay in the same range.
    """
    spark = rows.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    micros = unix_micros(order)
    min_micros, max_micros = (
        bound or 0 for bound in rows.agg(F.min(micros), F.max(micros)).first()
    )
    part_col = floor_div(micros - min_micros, (max_micros - min_micros) // parts + 1)
    rows.withColumn("part", part_col).write.partitionBy("part").parquet(
        folder.path_of("waiting")
    )

    folder.write_text("arrived/_open", "")
    stream = read_arrival_stream(spark, folder.path_of("arrived"), rows.schema)
    schedule = Schedule(folder.path_of("checkpoint"), catch_up=True)
    for part_index in range(parts):
        if folder.exists(f"waiting/part={part_index}"):
            folder.move(f"waiting/part={part_index}", f"arrived/{part_index}")
        job(stream, schedule).awaitTermination()
