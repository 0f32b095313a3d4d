"""Schema evolution: loads that add columns to the event table without rewriting existing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.operators.transform import enrich_events
from shoptrail.schema import SEARCH_COLUMNS
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.commits import Commit
from shoptrail.sources.lines import is_valid, parse_lines
from shoptrail.sources.tables import Table, discover_schema


def append_with_columns(
    lines_df: DataFrame,
    table: Table,
    entry: CatalogTable,
    extra_columns: Sequence[str],
    commit_name: str,
) -> Commit:
    """Append all valid events, including ``extra_columns``. Idempotent per ``commit_name``.

    New columns are inferred from the files just written and recorded in the catalog as a new schema version.
    They read as null for rows in older files. The two search fields keep their types, and any other
    undeclared field is stored as a string.
    """
    string_columns = [name for name in extra_columns if name not in SEARCH_COLUMNS]
    events_df = enrich_events(
        parse_lines(lines_df, string_columns).filter(is_valid()), *extra_columns
    )
    commit = table.append(events_df, commit_name)
    partition_paths = [f"{table.path}/{partition}" for partition in commit.partitions]
    schema = (
        discover_schema(table.spark, table.path, table.partition_by, partition_paths)
        if partition_paths
        else events_df.schema
    )
    entry.define(table.path, schema)
    entry.add_partitions(commit.partitions)
    return commit
