"""Streaming ranking of the most viewed products per one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, window
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.functions.instants import month_label, utc_date
from shoptrail.operators.dedup import top_n_per_key
from shoptrail.schema import PAGE_VIEW
from shoptrail.sources.tables import Table
from shoptrail.streaming.runtime import Schedule, start


def ranking_table(spark: SparkSession, root: str) -> Table:
    """Return the output table of :func:`stream_trending_products` under ``root``."""
    schema = "window_start timestamp, product_rank int, product_id string, view_count bigint, month string"
    return Table(spark, f"{root}/ranking", schema, ["month"])


def stream_trending_products(
    events: DataFrame, schedule: Schedule, root: str, top: int = 3
) -> StreamingQuery:
    """Maintain the ``top`` products by view count for one-hour windows that slide every 15 minutes.

    Counts only increase, so a product can enter a ranking only when its own count changes. Merging the stored
    top N with the top N of the batch's updated counts is therefore sufficient, even for late views.
    """
    ranking = ranking_table(events.sparkSession, root)

    def get_top_products(counts: DataFrame) -> DataFrame:
        ranked = top_n_per_key(
            counts,
            ["window_start"],
            [desc("view_count"), "product_id"],
            top,
            "product_rank",
        )
        return ranked.withColumn("month", month_label(utc_date("window_start"))).select(
            *ranking.schema.names
        )

    def merge_rankings(existing: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = existing.unionByName(updates).groupBy("window_start", "product_id")
        return get_top_products(candidates.agg(F.max("view_count").alias("view_count")))

    counts = (
        events.filter(is_event_type(PAGE_VIEW) & has_timestamp_and_keys("product_id"))
        .groupBy(
            window("event_timestamp", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            "product_id",
        )
        .agg(count("*").alias("view_count"))
    )
    return start(
        counts,
        schedule,
        lambda updates, _: ranking.merge(get_top_products(updates), merge_rankings),
        "update",
    )
