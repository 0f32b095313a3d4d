"""Incremental batch loads that resume from a bookmark and insert only new events."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from shoptrail.operators.dedup import deduplicate_events, filter_new_rows
from shoptrail.operators.transform import enrich_events
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.commits import Commit
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.lines import is_valid, parse_lines
from shoptrail.sources.scratch import spooled
from shoptrail.sources.tables import Table

log = logging.getLogger(__name__)

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
_MICROSECOND = dt.timedelta(microseconds=1)


class Bookmark:
    """A high-water mark: every line that arrived before this timestamp has been loaded.

    Each advance writes an empty marker file named after its timestamp, so updates are atomic and the
    bookmark never moves backward.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def position(self) -> dt.datetime | None:
        marker_micros = [int(name) for name in self._folder.files()]
        return _EPOCH + max(marker_micros) * _MICROSECOND if marker_micros else None

    def advance(self, timestamp: dt.datetime) -> None:
        marker_name = str((timestamp - _EPOCH) // _MICROSECOND)
        if not self._folder.exists(marker_name):
            self._folder.write_text(marker_name, "")


def insert_new_events(lines_df: DataFrame, table: Table) -> Commit:
    """Append the earliest valid record for each event id that is not already in any partition of the table."""
    # Materialize before deduplicating, so that deduplication and filtering out existing ids share one shuffle.
    with spooled(
        parse_lines(lines_df).filter(is_valid()).select(*EVENT_COLUMNS), "increment"
    ) as valid_df:
        return table.append(
            enrich_events(
                filter_new_rows(
                    deduplicate_events(valid_df), table.read(), keys=valid_df
                )
            )
        )


def incremental_load(
    lines_df: DataFrame,
    table: Table,
    bookmark: Bookmark,
    until: dt.datetime | None = None,
) -> Commit:
    """Insert new valid events from lines that arrived between the bookmark (inclusive) and ``until`` (exclusive).

    Without ``until``, there is no upper bound and the bookmark advances to the latest arrival time. More lines
    may still arrive with that timestamp, so the next run rereads it. Existing rows are never updated, and the
    bookmark advances only after the write, so the job is safe to rerun after a failure at any point.
    """
    arrived_at = col("arrived_at")
    if position := bookmark.position():
        lines_df = lines_df.filter(arrived_at >= position)
    if until:
        lines_df = lines_df.filter(arrived_at < until)
    elif (
        max_arrival_micros := lines_df.agg(unix_micros(F.max(arrived_at))).first()[0]
    ) is not None:
        until = _EPOCH + max_arrival_micros * _MICROSECOND

    commit = insert_new_events(lines_df, table)
    if until:
        bookmark.advance(until)
    log.info(
        "inserted %d events into %s; lines are loaded up to %s",
        commit.rows,
        table.path,
        bookmark.position(),
    )
    return commit
