"""Streaming deduplication of redelivered events, with state limited to recent event IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.functions.instants import (
    DAY,
    floor_timestamp,
    micros_between,
    add_micros,
    utc_date,
)
from shoptrail.jobs.quarantine import get_rows_missing_keys
from shoptrail.sources.scratch import cached
from shoptrail.sources.tables import Table
from shoptrail.streaming.runtime import Schedule, start


def passed_table(spark: SparkSession, root: str) -> Table:
    """Return the table of deduplicated arrivals written by :func:`stream_dedup`."""
    schema = "event_id string, arrived_at timestamp, event_timestamp timestamp, arrival_date date"
    return Table(spark, f"{root}/passed", schema, ["arrival_date"])


def stream_dedup(
    events: DataFrame, schedule: Schedule, root: str, horizon: int = DAY
) -> StreamingQuery:
    """Emit each arrival unless its ID was last seen, emitted or not, at most ``horizon`` microseconds earlier.

    Every arrival refreshes the ID's TTL, which Spark's ``dropDuplicatesWithinWatermark`` does not do.
    IDs are tracked in the state store, and each batch accesses only its own IDs. State is bucketed into time slots
    of length ``horizon``: an ID expires once the slot after its last arrival has ended. Rows missing an ID or a
    timestamp are written to ``root/quarantine``.
    """
    spark = events.sparkSession
    passed = passed_table(spark, root)
    quarantine = Table(
        spark, f"{root}/quarantine", get_rows_missing_keys(events).schema
    )

    def deduplicate_batch(batch: DataFrame, commit: str) -> None:
        with cached(batch), cached(_get_first_arrivals(batch, horizon)) as arrivals:
            if arrivals.filter("resumed").count():
                passed.merge(
                    arrivals.filter("resumed"),
                    _with_earliest_timestamps,
                    f"{commit}-resumed",
                )
            invalid_rows = get_rows_missing_keys(
                batch.filter(col("slot").isNull()).select(*events.columns)
            )
            run_concurrently(
                spark,
                lambda: passed.append(
                    arrivals.filter("passes").select(*passed.schema.names), commit
                ),
                lambda: quarantine.append(invalid_rows, commit),
            )

    # Each micro-batch contains two kinds of rows: its events, and the updated state for their IDs and slots.
    return start(
        events.unionByName(_build_dedup_state(events, horizon), True),
        schedule,
        deduplicate_batch,
        "update",
    )


def _build_dedup_state(events: DataFrame, horizon: int) -> DataFrame:
    """Aggregate the row count, first arrival and previous slot's last arrival per ID and ``slot`` (its end time)."""
    arrival_slot = _slot_end(horizon)
    is_arrival_slot = col("slot") == arrival_slot
    return (
        events.filter(has_timestamp_and_keys("event_id"))
        .withColumn(
            "slot", explode(array(arrival_slot, add_micros(arrival_slot, horizon)))
        )
        # The latest slot ends two horizons after the current one starts, so this evicts only slots that have ended.
        .withWatermark("slot", f"{2 * horizon} microseconds")
        .groupBy("event_id", "slot")
        .agg(
            count_if(is_arrival_slot).alias("rows_ever"),
            F.min(when(is_arrival_slot, _arrival_order())).alias("first_ever"),
            F.max(when(~is_arrival_slot, col("arrived_at"))).alias("previous"),
        )
    )


def _get_first_arrivals(batch: DataFrame, horizon: int) -> DataFrame:
    """Return the batch's first arrival per ID and slot, and whether it ``passes`` deduplication.

    Later arrivals in the same slot are within the horizon, so they are always duplicates. An arrival is ``resumed``
    if its rows were split between the previous batch and this one. An arrival so late that its slot has been
    evicted from state passes.
    """
    is_event = col("slot").isNull()
    slot_stats = (
        batch.filter(~is_event | has_timestamp_and_keys("event_id"))
        .groupBy("event_id", coalesce("slot", _slot_end(horizon)))
        .agg(
            count_if(is_event).alias("rows"),
            F.min(when(is_event, _arrival_order())).alias("first"),
            *(
                F.max(name).alias(name)
                for name in ("rows_ever", "first_ever", "previous")
            ),
        )
        .filter(col("rows") > 0)
    )
    is_new = col("rows") >= zeroifnull("rows_ever")
    gap_exceeds_horizon = coalesce(
        micros_between("previous", "first.arrived_at") > horizon, lit(True)
    )
    return slot_stats.select(
        "event_id",
        "first.*",
        (is_new & gap_exceeds_horizon).alias("passes"),
        (~is_new & (col("first") == col("first_ever"))).alias("resumed"),
        utc_date("first.arrived_at").alias("arrival_date"),
    )


def _slot_end(horizon: int) -> Column:
    return add_micros(floor_timestamp("arrived_at", horizon), horizon)


def _arrival_order() -> Column:
    return struct("arrived_at", "event_timestamp")


def _with_earliest_timestamps(passed: DataFrame, resumed: DataFrame) -> DataFrame:
    resumed_timestamps = resumed.select(
        "event_id", "arrived_at", col("event_timestamp").alias("other_time")
    )
    joined = passed.join(resumed_timestamps, ["event_id", "arrived_at"], "left")
    return joined.withColumn(
        "event_timestamp", least("event_timestamp", "other_time")
    ).drop("other_time")
