"""Error-rate alarm for the raw stream: detects intervals with too many corrupt or invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.monitoring import ALARM_PERIOD_MICROS
from shoptrail.functions.instants import floor_timestamp, add_micros, utc_date
from shoptrail.functions.numbers import exceeds_alarm_threshold
from shoptrail.operators.ordered import merge_spans
from shoptrail.sources.lines import (
    BLANK_LINE,
    has_status,
    is_corrupt_or_invalid,
    parse_lines,
)
from shoptrail.sources.tables import Table
from shoptrail.streaming.runtime import Schedule, start

_COUNT_COLUMNS = ("line_count", "bad_lines")


def alarms_table(spark: SparkSession, root: str) -> Table:
    """Return the table that :func:`stream_error_alarm` maintains under ``root``."""
    schema = "alarm_start timestamp, alarm_end timestamp, line_count bigint, bad_lines bigint, error_rate double"
    return Table(spark, f"{root}/alarms", schema)


def stream_error_alarm(
    lines: DataFrame, schedule: Schedule, root: str
) -> StreamingQuery:
    """Maintain one row per run of consecutive five-minute windows with an error rate above 5%.

    A window can span several micro-batches and drop back below the threshold as more lines arrive, so alarms
    are recomputed after each batch from the counts of all windows (at most 288 per day).
    """
    alarms = alarms_table(lines.sparkSession, root)
    window_counts = (
        parse_lines(lines)
        .filter(~has_status(BLANK_LINE))
        .groupBy(floor_timestamp("arrived_at", ALARM_PERIOD_MICROS).alias("started_at"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_corrupt_or_invalid()).alias("bad_lines"),
        )
    )
    return start(
        window_counts,
        schedule,
        lambda counts, _: alarms.replace(_build_alarms(counts)),
        "complete",
    )


def _build_alarms(window_counts: DataFrame) -> DataFrame:
    breaching_windows = window_counts.filter(
        exceeds_alarm_threshold("bad_lines", "line_count")
    ).withColumns(
        {
            "ended_at": add_micros("started_at", ALARM_PERIOD_MICROS),
            "date": utc_date("started_at"),
        }
    )
    daily_spans = merge_spans(breaching_windows, ["date"], 0, _COUNT_COLUMNS)
    return merge_spans(daily_spans, [], 0, _COUNT_COLUMNS).select(
        col("started_at").alias("alarm_start"),
        col("ended_at").alias("alarm_end"),
        *_COUNT_COLUMNS,
        (col("bad_lines") / col("line_count")).alias("error_rate"),
    )
