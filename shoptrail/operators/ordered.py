"""Skew-resistant, time-ordered window operations that avoid sorting a whole key in one task.

A window partitioned by user or session sends all of a key's rows to one task, and a crawler can account for a
third of a table. These operators range-partition each key into slices by row count, regardless of time span. They
compute within each slice, then combine the slices using one or two rows from each. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.instants import micros_between
from shoptrail.functions.numbers import hash_bucket
from shoptrail.operators.hot_keys import get_shuffle_parallelism
from shoptrail.sources.scratch import materialize

_SLICES_PER_TASK = 16


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Materialize ``df`` and add ``slice``, which range-partitions each key by ``order_by``. Ties share a slice.

    A slice starts wherever the hash of the key and sort value is a multiple of the target slice size, giving about
    16 split points per shuffle partition across all keys. Slices of a key with split points are numbered from 1.
    Any other key, including nearly every small one, has only slice 0.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    materialized = materialize(df.withColumn("_order", order_by), "sliced")
    hashed = materialized.withColumn("_key", xxhash64(lit(0), *keys))
    is_split_point = (
        hash_bucket(materialized.count() // num_slices + 1, "_key", "_order") == 0
    )
    split_points = (
        hashed.filter(is_split_point)
        .groupBy("_key")
        .agg(sort_array(collect_set("_order")).alias("_cuts"))
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("_cuts", index + stride - 1) <= col("_order"), index + stride
        ).otherwise(index)

    strides = lit([1 << power for power in range(num_slices.bit_length(), -1, -1)])
    slice_id = when(col("_cuts").isNull(), 0).otherwise(
        F.aggregate(strides, lit(0), binary_search_step) + 1
    )
    return hashed.join(broadcast(split_points), "_key", "left").select(
        *df.columns, slice_id.alias("slice")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool,
) -> DataFrame:
    """Add running aggregates per key over rows with a smaller ``order_by`` value, or an equal one too if ``inclusive``.

    ``order_by`` is an integer, usually microseconds; negate it to aggregate over later rows. An aggregate
    over an empty frame is null.
    """
    sliced = assign_range_slices(df, keys, order_by)
    slice_totals = (
        sliced.filter(_is_after_first_slice())
        .groupBy(*keys, "slice")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = {
        f"_before_{name}": spec.aggregate(name).over(preceding_slices)
        for name, spec in aggregates.items()
    }
    # Small enough to broadcast: at most two rows per split point.
    prefix_totals = slice_totals.withColumns(prefix_columns).drop(*aggregates)

    slice_window = Window.partitionBy(*keys, "slice").orderBy(order_by)
    frame = slice_window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    running_columns = {
        name: spec.combine(
            col(f"_before_{name}"), spec.aggregate(spec.value).over(frame)
        )
        for name, spec in aggregates.items()
    }
    return (
        sliced.join(broadcast(prefix_totals), [*keys, "slice"], "left")
        .withColumns(running_columns)
        .drop("slice", *prefix_columns)
    )


def with_next_step(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Pair each distinct (timestamp, value) step of a key with the next one, ordered by time and then ``value_col``.

    Returns ``key``, ``event_timestamp``, ``value_col``, ``next_timestamp`` and ``next_<value_col>``. The last
    two are null for a key's last step.
    """
    sort_cols = ("event_timestamp", value_col)
    step = struct(*sort_cols)
    slice_window = Window.partitionBy(key, "slice").orderBy(*sort_cols)
    steps = assign_range_slices(df.select(key, *sort_cols).distinct(), [key], step)
    local_steps = steps.withColumns(
        {
            "next": lead(step).over(slice_window),
            "opens": row_number().over(slice_window) == 1,
        }
    )

    is_slice_end = _is_after_first_slice() & col("next").isNull()
    next_step = lead(step).over(Window.partitionBy(key).orderBy(*sort_cols))
    cross_slice_steps = (
        local_steps.filter(_is_after_first_slice() & col("opens") | is_slice_end)
        .withColumn("following", next_step)
        .filter(is_slice_end)
    )
    linked_steps = (
        local_steps.filter(~is_slice_end)
        .select(key, *sort_cols, "next")
        .union(cross_slice_steps.select(key, *sort_cols, "following"))
    )
    return linked_steps.select(
        key,
        *sort_cols,
        col("next.event_timestamp").alias("next_timestamp"),
        col(f"next.{value_col}").alias(f"next_{value_col}"),
    )


def with_span_number(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``span_no``, a 1-based number for each group of spans at most ``gap`` microseconds apart (gaps and islands).

    A span runs from ``started_at`` to ``ended_at``. Callers pre-aggregate events to one span per time
    bucket, so a key has only a few rows per bucket regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = coalesce(
        micros_between(max_previous_end, "started_at") > gap, lit(True)
    )
    numbered = spans.withColumn("_opens", is_group_start).withColumn(
        "span_no", count_if("_opens").over(window)
    )
    return numbered.drop("_opens")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each group from :func:`with_span_number` into one row with its bounds and the totals of the ``sums`` columns."""
    return (
        with_span_number(spans, keys, gap)
        .groupBy(*keys, "span_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("span_no")
    )


def value_runs(observations: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``value_col`` into runs. Timestamps must be unique per key.

    Returns ``key``, ``valid_from``, ``valid_to`` (the start of the next run), ``value_col`` and ``observations``.
    """
    sliced = assign_range_slices(
        observations.select(key, "event_timestamp", value_col),
        [key],
        col("event_timestamp"),
    ).select(
        key,
        "slice",
        col("event_timestamp").alias("valid_from"),
        value_col,
        lit(1).cast("long").alias("observations"),
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("valid_from")
    local_runs = _merge_adjacent_runs(
        sliced, [key, "slice"], value_col, lit(True)
    ).withColumns(
        {
            "valid_to": lead("valid_from").over(slice_window),
            "opens": row_number().over(slice_window) == 1,
        }
    )

    # Only the first and last runs of a slice can extend into an adjacent slice.
    is_boundary_run = _is_after_first_slice() & (
        col("opens") | col("valid_to").isNull()
    )
    merged_runs = _merge_adjacent_runs(
        local_runs.filter(is_boundary_run),
        [key],
        value_col,
        col("opens"),
        F.max("valid_to").alias("valid_to"),
    )
    next_start = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    output_cols = (key, "valid_from", "valid_to", value_col, "observations")
    boundary_runs = merged_runs.withColumn("valid_to", coalesce("valid_to", next_start))
    return (
        local_runs.filter(~is_boundary_run)
        .select(*output_cols)
        .union(boundary_runs.select(*output_cols))
    )


def _is_after_first_slice() -> Column:
    return col("slice") > 0


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    can_merge: Column,
    *aggregates: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    extends_previous = can_merge & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    return (
        runs.withColumn("starts", ~extends_previous)
        .withColumn("run", count_if("starts").over(window))
        .groupBy(*keys, "run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("observations").alias("observations"),
            *aggregates,
        )
    )
