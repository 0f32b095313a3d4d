"""Approximate aggregations based on sketches. See :mod:`shoptrail.analytics.sketches`."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import sketches
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.inputs import shop_events
from shoptrail.sources.results import save_result


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per device, browser, country and hour."""
    return sketches.approx_unique_users(shop_events(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per category."""
    return sketches.approx_order_value_quantiles(shop_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, sessions, pages and products that account for at least 0.5% of traffic."""
    return sketches.approx_heavy_hitters(shop_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of product categories."""
    return sketches.approx_audience_overlap(shop_events(spark, data_dir))


def user_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches, then merge them into weekly, monthly and overall distinct user estimates."""
    daily_sketches = sketches.daily_user_sketches(shop_events(spark, data_dir))
    return sketches.user_sketch_rollup(
        save_result(daily_sketches, Workspace(spark, "sketches").path("daily_users"))
    )
