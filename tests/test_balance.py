"""Data skew tests: a hot key holding half of the rows must still be distributed across many tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unix_micros

from shoptrail.operators.hot_keys import with_group_aggregate
from shoptrail.operators.numbering import with_row_number
from shoptrail.operators.ordered import (
    running_sum,
    assign_range_slices,
    value_runs,
    with_next_step,
    with_running_aggregates,
)
from shoptrail.session import defaulting, overriding
from shoptrail.sources.tables import Table
from tests.builders import data_files

NUM_ROWS = 60_000
OPERATORS = {
    "group_total": lambda df: with_group_aggregate(
        df, ["key"], "total", F.sum, "id", salt_by="id"
    ),
    "next_step": lambda df: with_next_step(df, "key", "id"),
    "row_number": lambda df: with_row_number(df, "number", "id", col("key")),
    "running": lambda df: with_running_aggregates(
        df,
        ["key"],
        unix_micros("event_timestamp"),
        {"sum": running_sum("id")},
        inclusive=True,
    ),
    "sliced": lambda df: assign_range_slices(
        df, ["key"], col("event_timestamp")
    ).repartition(8, "key", "slice"),
    "value_runs": lambda df: value_runs(df, "key", "id"),
}


@pytest.fixture(params=[10_000, 1], ids=["over a week", "within a minute"])
def skewed(spark, request):
    """Yield a DataFrame where every other row has key 0, with the session configured to treat it as too large to broadcast."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with overriding(spark, large_table_conf):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id",
            "id % 2 * (id % 40) AS key",
            f"timestamp_millis(id * {request.param}) AS event_timestamp",
        )


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_is_distributed_across_tasks(skewed, operator):
    result = (
        OPERATORS[operator](skewed).withColumn("task", spark_partition_id()).toArrow()
    )
    assert len(result) == NUM_ROWS
    assert max(result["task"].value_counts().field("counts").to_pylist()) < NUM_ROWS / 4


def test_write_parallelism_scales_with_partition_size(spark, skewed, tmp_path):
    df = skewed.filter("key = 0 OR (key = 1 AND id % 1000 = 1)")
    Table(spark, str(tmp_path), df.schema, ["key"]).append(df)
    assert len(data_files(tmp_path / "key=0")) == 8
    assert len(data_files(tmp_path / "key=1")) == 1


def test_conf_defaults_respect_session_values_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with defaulting(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None
