"""End-to-end pipeline: land raw lines, load them into a validated catalog table and save a report."""

from pyspark.sql import DataFrame

from shoptrail.analytics.reports import daily_revenue
from shoptrail.jobs.batch_load import validated_load
from shoptrail.schema import PARTITION_COLUMNS
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.raw_zone import land_lines
from shoptrail.sources.results import save_result


def raw_to_daily_revenue(
    lines_df: DataFrame, commit_name: str, root: str, entry: CatalogTable
) -> DataFrame:
    """Land and load the lines under ``root``, and return the saved daily revenue report.

    ``commit_name`` is the idempotency key for this batch, which is landed only once under that name.
    Later stages add only missing data, so the job is safe to rerun after a failure at any stage.
    """
    land_lines(lines_df, f"{root}/raw", commit=commit_name)
    validated_load(
        lines_df.sparkSession,
        f"{root}/raw",
        f"{root}/events",
        f"{root}/quarantine",
        entry,
    )
    report_df = save_result(
        daily_revenue(entry.read()), f"{root}/results/daily_revenue"
    )
    return report_df.orderBy(*PARTITION_COLUMNS, ascending=False)
