"""Completeness checks between the input stream and the stored event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.functions.events import is_event_type
from shoptrail.functions.instants import utc_date
from shoptrail.functions.text import non_empty
from shoptrail.operators.transform import clear_defaults
from shoptrail.schema import EVENT_COLUMNS, MARKER_EVENT_TYPE
from shoptrail.sources.lines import is_valid, parse_lines
from shoptrail.sources.scratch import materialize


def marker_event_check(lines: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Check whether each marker event sent to the stream is present in the stored table."""
    markers = (
        parse_lines(lines)
        .filter(is_event_type(MARKER_EVENT_TYPE) & non_empty("event_id"))
        .groupBy("event_id")
        .agg(count("*").alias("times_sent"), F.min("arrived_at").alias("first_sent_at"))
    )
    # Materialize so Spark knows the marker set is small and can push the semi join below the aggregation.
    markers = materialize(markers, "markers")
    stored_counts = (
        stored_events.groupBy("event_id")
        .agg(count("*").alias("stored_rows"))
        .join(markers, "event_id", "left_semi")
    )
    return (
        markers.join(stored_counts, "event_id", "left")
        .fillna(0, ["stored_rows"])
        .withColumn("found", col("stored_rows") > 0)
    )


def load_reconciliation(lines: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count valid raw events that are ``matched``, ``changed`` or ``missing`` in the table, by first arrival date.

    An event is matched if a stored row equals one of its valid lines in every field, treating default values
    as nulls. It is changed if its ID is stored only with different values. The two sides are unioned and
    aggregated rather than joined, which avoids a many-to-many join on heavily duplicated IDs.
    """
    source_rows = (
        parse_lines(lines)
        .filter(is_valid())
        .select(*EVENT_COLUMNS, "arrived_at", lit(False).alias("stored"))
    )
    target_rows = stored_events.select(*EVENT_COLUMNS, lit(True).alias("stored"))
    presence_aggs = (
        F.min("arrived_at").alias("arrived_at"),
        F.max("stored").alias("stored"),
    )
    in_source = col("arrived_at").isNotNull()
    in_target = col("stored")
    versions = (
        clear_defaults(source_rows.unionByName(target_rows, allowMissingColumns=True))
        .groupBy(*EVENT_COLUMNS)
        .agg(*presence_aggs)
    )
    return (
        versions.groupBy("event_id")
        .agg(*presence_aggs, F.max(in_source & in_target).alias("matched"))
        .filter(in_source)
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("events"),
            count_if("matched").alias("matched"),
            count_if(in_target & ~col("matched")).alias("changed"),
            count_if(~in_target).alias("missing"),
        )
    )
