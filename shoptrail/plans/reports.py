"""Standard business reports and their publication. See :mod:`shoptrail.analytics.reports`."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.analytics import reports
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.jobs import publish
from shoptrail.operators.transform import enrich_events
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.inputs import shop_events

REPORT_DATE = dt.date(2026, 1, 1)
PROBE_EVENT_ID = "test-1767268800"

# The column summed as each published report's control total, used to verify the stored files.
CONTROL_COLUMNS = {
    "events_by_type": "event_count",
    "daily_revenue": "total_revenue",
    "top_products_by_views": "view_count",
    "engagement_by_device": "unique_users",
    "conversion_funnel": "users",
    "hourly_traffic": "unique_users",
    "top_products_by_revenue": "total_revenue",
    "geo_distribution": "unique_users",
    "browser_stats": "total_revenue",
    "day_of_week_performance": "purchases",
    "date_partition_lookup": "revenue",
    "category_performance": "viewers",
}

SALES_BY_MONTH_AND_DEVICE = """
    SELECT year, month, device_type,
           count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue
    FROM events
    WHERE event_type = 'purchase'
    GROUP BY year, month, device_type
"""


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return reports.total_events(_load_enriched_events(spark, data_dir))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per event type, most frequent first."""
    return reports.events_by_type(_load_enriched_events(spark, data_dir))


def event_type_counts_unsorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per event type without sorting, as a sanity check on a new table."""
    return reports.event_type_counts(_load_enriched_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases, revenue and average order value per day."""
    return reports.daily_revenue(_load_enriched_events(spark, data_dir))


def top_products_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by views."""
    return reports.top_products_by_views(_load_enriched_events(spark, data_dir))


def engagement_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users, events and events per user for each device type."""
    return reports.engagement_by_device(_load_enriched_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users at each funnel stage: view, add to cart and purchase."""
    return reports.conversion_funnel(_load_enriched_events(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by hour of day."""
    return reports.hourly_traffic(_load_enriched_events(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return reports.top_products_by_revenue(_load_enriched_events(spark, data_dir))


def top_products_by_revenue_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue, regardless of category."""
    return reports.top_products_by_revenue_brief(_load_enriched_events(spark, data_dir))


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by user count."""
    return reports.geo_distribution(_load_enriched_events(spark, data_dir))


def browser_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, events and revenue per browser."""
    return reports.browser_stats(_load_enriched_events(spark, data_dir))


def day_of_week_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users, purchases and revenue by day of week."""
    return reports.day_of_week_performance(_load_enriched_events(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, cart users, buyers and revenue per category."""
    return reports.category_performance(_load_enriched_events(spark, data_dir))


def event_by_id(
    spark: SparkSession, data_dir: str, event_id: str = PROBE_EVENT_ID
) -> DataFrame:
    """Return all stored rows for an event ID, including duplicates."""
    return reports.event_by_id(_load_enriched_events(spark, data_dir), event_id)


def date_partition_lookup(
    spark: SparkSession, data_dir: str, date: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the first 100 rows for ``date``, scanning only that date's partition."""
    return reports.date_partition_lookup(
        _load_partitioned_events(spark, data_dir), date
    )


def events_on_date(
    spark: SparkSession, data_dir: str, date: dt.date = REPORT_DATE
) -> DataFrame:
    """Count the events on ``date``, scanning only that date's partition."""
    return reports.events_on_date(_load_partitioned_events(spark, data_dir), date)


def category_revenue_month(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_DATE
) -> DataFrame:
    """Aggregate events and revenue per category for the given date's month, scanning only that month's partitions."""
    return reports.category_revenue_month(
        _load_partitioned_events(spark, data_dir), month.year, month.month
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 12 standard reports, and return the row count and control total of each."""
    workspace = Workspace(spark, "publish")
    catalog_table = workspace.register_events(shop_events(spark, data_dir))
    published_reports = publish.publish_reports(
        catalog_table, workspace.path("results"), REPORT_DATE
    )
    control_totals = (
        report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[name]).cast("double").alias("measure_total"),
        )
        for name, report in published_reports.items()
    )
    return reduce(lambda acc, df: acc.union(df), control_totals)


def run_sql_report(
    spark: SparkSession, data_dir: str, statement: str = SALES_BY_MONTH_AND_DEVICE
) -> DataFrame:
    """Run an ad hoc SQL query against the ``events`` catalog table, and return the stored result."""
    workspace = Workspace(spark, "sql")
    catalog_table = workspace.register_events(shop_events(spark, data_dir))
    return publish.run_sql_report(catalog_table, statement, workspace.path("result"))


def _load_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_events(shop_events(spark, data_dir))


def _load_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, "report").store_events(shop_events(spark, data_dir)).read()
