"""Full rebuild that normalizes and deduplicates a table written by multiple loaders."""

from pyspark.sql import DataFrame

from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.jobs.quarantine import get_rows_missing_keys
from shoptrail.operators.dedup import deduplicate_events
from shoptrail.operators.transform import clear_defaults, enrich_events
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.commits import Commit
from shoptrail.sources.results import save_result
from shoptrail.sources.tables import Table


def rebuild_event_table(
    events_df: DataFrame, target: Table, quarantine_path: str, entry: CatalogTable
) -> Commit:
    """Write deduplicated events to ``target``, with placeholder defaults replaced by nulls, and register it.

    The source is not modified, and ``entry`` keeps pointing to it until the new files are fully written.
    """
    cleaned_df = clear_defaults(events_df)
    save_result(get_rows_missing_keys(cleaned_df).hint("rebalance"), quarantine_path)
    commit = target.replace(
        enrich_events(
            deduplicate_events(cleaned_df.filter(has_timestamp_and_keys("event_id")))
        )
    )
    entry.replace(target.path, target.schema)
    return commit
