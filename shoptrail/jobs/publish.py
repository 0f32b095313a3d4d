"""Jobs that run reports against the catalog's event table and save the results for BI tools."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.analytics.reports import standard_reports
from shoptrail.concurrency import run_concurrently
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.results import save_result


def publish_reports(
    entry: CatalogTable,
    results_path: str,
    lookup_date: dt.date,
    report_names: Sequence[str] = (),
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Save the named standard reports (all twelve by default), overwriting each report's own directory.

    Returns the results by report name, read back from the saved files.
    """
    reports = standard_reports(lookup_date)
    if unknown_names := sorted(set(report_names) - reports.keys()):
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {list(reports)}"
        )
    selected_names = [
        name for name in reports if name in report_names or not report_names
    ]
    events_df = entry.read()

    def publish(name: str) -> DataFrame:
        return save_result(
            reports[name](events_df), f"{results_path}/{name}", file_format
        )

    return dict(
        zip(
            selected_names,
            run_concurrently(
                entry.spark, *(partial(publish, name) for name in selected_names)
            ),
        )
    )


def run_sql_report(
    entry: CatalogTable, statement: str, result_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Run a Spark SQL query with the event table available as ``events``, and save the result.

    The statement is wrapped in a subquery, so Spark rejects DML and DDL.
    """
    query = statement.strip().removesuffix(";")
    result_df = entry.spark.sql(
        f"WITH events AS (SELECT * FROM {entry.identifier}) SELECT * FROM (\n{query}\n)"
    )
    return save_result(result_df, result_path, file_format)
