"""Event deduplication, within one input and against an existing table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from shoptrail.functions.events import event_sort_order
from shoptrail.operators.hot_keys import is_broadcastable
from shoptrail.operators.screen import apply_bloom_filter


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle. Each task shuffles at most ``n``
    rows per key, so a hot key with a third of all rows costs no more than any other.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def deduplicate_events(
    events: DataFrame, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Keep the first row per ``event_id`` by ``order_by``. Defaults to the earliest, with ties broken by its fields."""
    return top_n_per_key(
        events, ["event_id"], order_by or event_sort_order(), 1, "_copy"
    ).drop("_copy")


def filter_new_rows(
    df: DataFrame,
    existing: DataFrame,
    key: str = "event_id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing``. ``df`` must be unique by key and is usually small.

    An anti-join can only broadcast its right side, so a direct one would always shuffle the existing keys.
    They are pre-filtered with :func:`filter_by_keys` instead. ``keys`` is an optional, cheaper source of the keys in ``df``.
    """
    return df.join(
        filter_by_keys(existing.select(key), df if keys is None else keys, key),
        key,
        "left_anti",
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str = "event_id") -> DataFrame:
    """Return the distinct rows of ``df`` whose ``key`` is in ``keys``.

    If ``keys`` is broadcastable, Spark filters ``df`` in place. Otherwise the rows are Bloom-filtered and
    deduplicated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    keys = keys.select(key)
    candidates = df if is_broadcastable(keys) else apply_bloom_filter(df, keys, key)
    return candidates.distinct().join(keys, key, "left_semi")
