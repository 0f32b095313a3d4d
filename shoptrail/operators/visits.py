"""Pre-aggregation for sessionizing events into visits, shared by the batch report and the live table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.functions.instants import MINUTE, time_bucket_index

VISIT_TIMEOUT = 30 * MINUTE


def build_activity_spans(
    events: DataFrame, gap: int, *agg_exprs: Column, split_by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate each user's events into one span per time bucket (``slot``) of ``gap`` microseconds.

    Events in the same bucket are at most ``gap`` apart, so they always belong to the same visit. This is
    a plain aggregation that reduces even the most active user to one row per bucket.
    """
    return (
        events.filter(has_timestamp_and_keys("user_id"))
        .groupBy(
            "user_id",
            time_bucket_index("event_timestamp", gap).alias("slot"),
            *split_by,
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            *agg_exprs,
        )
    )
