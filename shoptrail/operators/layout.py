"""Explicit assignment of rows to partitions, to control the number of output files."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shoptrail.functions.numbers import hash_bucket


def assign_tasks(
    df: DataFrame,
    group: Column,
    tasks_per_group: Mapping[str, int],
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Repartition so that each value of ``group`` gets the number of dedicated tasks given in ``tasks_per_group``.

    With hash partitioning, two buckets of a group could collide in one task and produce an oversized file.
    ``tasks_per_group`` has one entry per date, which bounds the size of the broadcast lookup table.
    """
    offsets = [0, *accumulate(tasks_per_group.values())]
    task_ranges = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_group": list(tasks_per_group),
                "_first": offsets[:-1],
                "_tasks": list(tasks_per_group.values()),
            }
        ),
        "_group string, _first int, _tasks int",
    )
    keyed = df.withColumns({"_group": group, "_spread": xxhash64(*spread_by)})
    partition_id = col("_first") + hash_bucket(col("_tasks"), "_spread")
    assigned = (
        keyed.join(broadcast(task_ranges), "_group")
        .withColumn("_task", partition_id)
        .drop(*task_ranges.columns, "_spread")
    )
    return assigned.repartitionById(max(offsets[-1], 1), "_task").drop("_task")
