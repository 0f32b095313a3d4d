"""Streaming sessionization of events into visits. Late events can extend or merge existing visits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_event_type
from shoptrail.operators.ordered import merge_spans
from shoptrail.operators.visits import VISIT_TIMEOUT, build_activity_spans
from shoptrail.schema import PURCHASE
from shoptrail.sources.live_tables import LiveTable
from shoptrail.streaming.runtime import Schedule, start


def visits_table(spark: SparkSession, root: str, gap: int = VISIT_TIMEOUT) -> LiveTable:
    """Return the output table of :func:`stream_visits` under ``root``. Its facts are per-batch visits."""
    schema = "user_id string, started_at timestamp, ended_at timestamp, event_count bigint, purchases bigint"
    merge_visits = partial(
        merge_spans, keys=["user_id"], gap=gap, sums=["event_count", "purchases"]
    )
    return LiveTable(
        spark,
        f"{root}/visits",
        ["user_id"],
        schema=schema,
        fact_schema=schema,
        condense=merge_visits,
        derive=merge_visits,
    )


def stream_visits(
    events: DataFrame, schedule: Schedule, root: str, gap: int = VISIT_TIMEOUT
) -> StreamingQuery:
    """Maintain one row per visit, including open visits.

    A visit is a sequence of a user's events with no inactivity longer than ``gap`` microseconds.
    """
    table = visits_table(events.sparkSession, root, gap)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        table.add(
            build_activity_spans(
                batch, gap, count_if(is_event_type(PURCHASE)).alias("purchases")
            ),
            batch_name,
        )

    return start(
        events.select("user_id", "event_timestamp", "event_type"),
        schedule,
        process_batch,
    )
