"""Replay quarantined lines with a correction for a known client bug."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from shoptrail.functions.rules import UNREADABLE
from shoptrail.operators.dedup import deduplicate_events, filter_new_rows
from shoptrail.operators.transform import enrich_events
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.lines import Correction, is_valid, parse_lines
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table

log = logging.getLogger(__name__)


def replay_quarantine(
    quarantine: Table, table: Table, entry: CatalogTable, correction: Correction
) -> DataFrame:
    """Correct and revalidate each quarantined line, then load the valid events that are not yet in the table.

    Returns each ``line_id`` with its ``outcome`` (loaded, duplicate or rejected), the remaining ``errors`` and, if
    valid, its ``event_id`` and ``event_timestamp``. Lines are read in their masked form. Only rejected lines stay in
    the quarantine, which is updated last so that an interrupted run can safely be retried.
    """
    pending = quarantine.read().withColumnsRenamed(
        {"masked_text": "line_text", "errors": "old_errors"}
    )
    # Records for unreadable files have no text to validate, so keep their original errors.
    errors = when(
        array_contains("old_errors", UNREADABLE), col("old_errors")
    ).otherwise(col("errors"))
    parsed = parse_lines(pending, correction=correction)
    lines = materialize(
        parsed.withColumns({"errors": errors, "row": monotonically_increasing_id()}),
        "replayed",
    )

    deduplicated = deduplicate_events(
        lines.filter(is_valid()), ["event_timestamp", "line_id", "line_text"]
    )
    recovered = materialize(filter_new_rows(deduplicated, table.read()), "recovered")
    commit = table.append(enrich_events(recovered))
    entry.register(table.path, table.schema)
    rejected = lines.filter(~is_valid()).withColumnRenamed("line_text", "masked_text")
    quarantine.replace(rejected.select(*quarantine.schema.names))
    log.info("recovered %d events from %s", commit.rows, quarantine.path)

    outcome = (
        when(col("loaded"), "loaded")
        .when(is_valid(), "duplicate")
        .otherwise("rejected")
    )
    event_columns = (
        when(is_valid(), col(name)).alias(name)
        for name in ("event_id", "event_timestamp")
    )
    flagged = lines.join(
        recovered.select("row", lit(True).alias("loaded")), "row", "left"
    )
    return flagged.select("line_id", outcome.alias("outcome"), "errors", *event_columns)
