"""Reprocess raw lines and upsert them into the existing table, overwriting the stored version of each event."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptrail.operators.dedup import deduplicate_events, filter_by_keys
from shoptrail.operators.hot_keys import salted_join
from shoptrail.operators.screen import with_bloom_filter_flag
from shoptrail.operators.transform import enrich_events
from shoptrail.sources.commits import Commit
from shoptrail.sources.lines import is_valid, parse_lines
from shoptrail.sources.scratch import materialize, spooled
from shoptrail.sources.tables import Table, row_position_hash, no_shuffle_write_conf

log = logging.getLogger(__name__)


def reprocess_upsert(lines: DataFrame, table: Table) -> DataFrame:
    """Upsert the valid raw events: replace all stored copies in any date partition and insert new events.

    Only partitions that gain or lose a row are rewritten. The others are only scanned for their ids.
    Returns each raw ``event_id`` with its ``origin``: ``updated`` or ``inserted``.
    """
    source = materialize(
        enrich_events(deduplicate_events(parse_lines(lines).filter(is_valid()))),
        "source",
    )
    superseded = materialize(_find_superseded_rows(table, source), "displaced")
    updated = (
        superseded.select("event_id").distinct().withColumn("origin", lit("updated"))
    )
    replace_events(table, source, displaced=superseded)
    return (
        source.select("event_id").join(updated, "event_id", "left").fillna("inserted")
    )


def replace_events(
    table: Table,
    events: DataFrame,
    commit: str | None = None,
    *,
    displaced: DataFrame | None = None,
) -> Commit:
    """Upsert enriched events, which must be unique by id, replacing all stored rows with the same ids.

    Only stored rows that may match an id are shuffled. The rest are written by the tasks that read them.
    To skip the id lookup, pass ``displaced``: the matching ids already in the table, with their partition columns.
    """
    if existing_commit := table.committed(commit):
        return existing_commit
    if displaced is None:
        with spooled(_find_superseded_rows(table, events), "displaced") as superseded:
            return replace_events(table, events, commit, displaced=superseded)

    partitions = table.partitions_of(displaced.union(events.select(*displaced.columns)))
    stored = table.read(partitions, added_columns=True)
    ids = displaced.select("event_id")
    flagged = with_bloom_filter_flag(
        stored.withColumn("_row", row_position_hash(stored)),
        ids,
        "event_id",
        "_suspect",
    )
    false_positives = salted_join(
        flagged.filter("_suspect"), ids, ["event_id"], "anti", salt_by="_row"
    )
    shuffled = table.arrange(
        false_positives.drop("_row", "_suspect").unionByName(
            events, allowMissingColumns=True
        )
    )
    rows = (
        flagged.filter("NOT _suspect")
        .drop("_row", "_suspect")
        .unionByName(shuffled, allowMissingColumns=True)
    )
    log.info("rewriting %d partitions of %s", len(partitions), table.path)
    with no_shuffle_write_conf(table.spark):
        return table.replace(rows, partitions, commit, arranged=True)


def _find_superseded_rows(table: Table, events: DataFrame) -> DataFrame:
    return filter_by_keys(table.read().select("event_id", *table.partition_by), events)
