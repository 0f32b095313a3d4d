"""Quarantine table for rejected lines and their rejection reasons, with email and IP addresses masked."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.functions.instants import utc_date
from shoptrail.functions.privacy import mask_addresses
from shoptrail.functions.text import non_empty
from shoptrail.sources.commits import Commit
from shoptrail.sources.lines import is_corrupt_or_invalid, parse_lines
from shoptrail.sources.scratch import spooled
from shoptrail.sources.tables import Table

# Stream lines are identified by line id, and raw zone lines by source file.
_ORIGIN_COLUMN_TYPES = {"line_id": "bigint", "source_file": "string"}
_SCHEMA = "line_id bigint, source_file string, errors array<string>, masked_text string, arrival_date date"


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected lines, partitioned by arrival date."""
    return Table(spark, path, _SCHEMA, ["arrival_date"])


def quarantine_columns(origin_column: str, arrival_date: Column) -> list[Column]:
    """Return columns that map a parsed line to the quarantine schema, masking its text and omitting its event fields.

    ``origin_column`` identifies where the line came from: ``line_id`` or ``source_file``.
    """
    origin_exprs = {
        name: lit(None).cast(data_type)
        for name, data_type in _ORIGIN_COLUMN_TYPES.items()
    } | {origin_column: col(origin_column)}
    return [
        *(expr.alias(name) for name, expr in origin_exprs.items()),
        col("errors"),
        mask_addresses("line_text").alias("masked_text"),
        arrival_date.alias("arrival_date"),
    ]


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the corrupt and invalid stream lines in the quarantine schema."""
    return parsed_df.filter(is_corrupt_or_invalid()).select(
        *quarantine_columns("line_id", utc_date("arrived_at"))
    )


def get_rows_missing_keys(events_df: DataFrame) -> DataFrame:
    """Return events missing an id or a timestamp, with a ``reason`` column and addresses in ``page_url`` masked."""
    reason = when(non_empty("event_id"), "no_timestamp").otherwise("no_event_id")
    missing_keys_df = events_df.filter(~has_timestamp_and_keys("event_id"))
    return missing_keys_df.withColumns(
        {"page_url": mask_addresses("page_url"), "reason": reason}
    )


def append_to_quarantine(
    quarantine: Table,
    rejected_df: DataFrame,
    origin_column: str,
    partitions: Sequence[str],
) -> Commit:
    """Append rows whose line id or source file is not already quarantined. All rows must belong to ``partitions``."""
    existing_keys_df = quarantine.read(partitions).select(origin_column).distinct()
    return quarantine.append(
        rejected_df.join(existing_keys_df, origin_column, "left_anti").select(
            *rejected_df.columns
        )
    )


def quarantine_lines(lines_df: DataFrame, quarantine: Table) -> Commit:
    """Quarantine every corrupt or invalid line in ``lines_df``. Reruns are idempotent."""
    with spooled(get_rejected_lines(parse_lines(lines_df)), "rejected") as rejected_df:
        return append_to_quarantine(
            quarantine, rejected_df, "line_id", quarantine.partitions_of(rejected_df)
        )
