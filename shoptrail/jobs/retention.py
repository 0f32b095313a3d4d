"""Retention: raw files are kept for 30 days and saved query results for 7; old partitions can be retired.

These jobs never delete from the real object store. They list expired objects for the store's owner to act on,
or drop expired partitions from the catalog. The reference time is always passed in, never read from the clock.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.instants import DAY, micros_between
from shoptrail.functions.numbers import floor_div
from shoptrail.functions.object_keys import parse_partition_date
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.listings import (
    RAW_AREA,
    RAW_RETENTION_DAYS,
    RESULT_RETENTION_DAYS,
    build_inventory,
    list_objects,
)
from shoptrail.sources.results import save_result
from shoptrail.sources.scratch import materialize
from shoptrail.sources.working_copy import WorkingCopy

log = logging.getLogger(__name__)


class ExpiryResult(NamedTuple):
    """The saved lists of expired and remaining objects."""

    expired: DataFrame
    remaining: DataFrame


def with_expiry(objects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add each object's ``age_days`` and ``expired`` flag at ``as_of`` to an inventory.

    Age is measured from delivery or modification time, never from a date in the key. An object exactly at its
    retention limit is kept, as is any object that is neither a raw file nor under ``results/``.
    """
    is_result = col("object_key").startswith("results/")
    retention_days = when(col("in_raw_zone"), RAW_RETENTION_DAYS).when(
        is_result, RESULT_RETENTION_DAYS
    )
    age_micros = micros_between("modified_at", lit(as_of))
    is_expired = coalesce(age_micros > retention_days * DAY, lit(False))
    return objects.withColumns(
        {"age_days": floor_div(age_micros, DAY).cast("int"), "expired": is_expired}
    )


def write_expiry_lists(
    objects: DataFrame, as_of: dt.datetime, output_path: str
) -> ExpiryResult:
    """Split an inventory into ``expired`` and ``remaining`` lists and write them under ``output_path``."""
    flagged = with_expiry(objects, as_of)
    expired = flagged.filter("expired").select(
        "area", "object_key", "size_bytes", "age_days"
    )
    remaining = flagged.filter("NOT expired").select(
        "area", "object_key", "size_bytes", "modified_at"
    )
    return ExpiryResult(
        save_result(expired, f"{output_path}/expired"),
        save_result(remaining, f"{output_path}/remaining"),
    )


def expire_objects(
    raw_objects: DataFrame, listing: DataFrame, as_of: dt.datetime, output_path: str
) -> tuple[ExpiryResult, WorkingCopy]:
    """Run :func:`write_expiry_lists` and delete the expired files from a working copy of the raw zone."""
    expiry, working_copy = run_concurrently(
        raw_objects.sparkSession,
        lambda: write_expiry_lists(
            build_inventory(list_objects(raw_objects), listing), as_of, output_path
        ),
        lambda: WorkingCopy(raw_objects),
    )
    working_copy.remove(expiry.expired.filter(col("area") == RAW_AREA))
    return expiry, working_copy


def apply_partition_retention(
    entry: CatalogTable, as_of: dt.date, retention_days: int
) -> DataFrame:
    """Drop partitions dated more than ``retention_days`` before ``as_of`` from the catalog, keeping their files.

    Returns each registered ``folder`` with its ``partition_date``, its ``row_count`` and whether it was
    ``retired``. Folders without a date are kept. Later loads do not restore retired dates.
    """
    partition_date = parse_partition_date("folder")
    partitions = entry.partitions().join(entry.row_counts(), "folder", "left")
    report = partitions.select(
        "folder",
        partition_date.alias("partition_date"),
        coalesce("row_count", lit(0)).alias("row_count"),
        coalesce(
            datediff(lit(as_of), partition_date) > retention_days, lit(False)
        ).alias("retired"),
    )
    # Materialize the row counts while the partitions are still visible in the table.
    report = materialize(report, "partitions")
    cutoff_date = as_of - dt.timedelta(days=retention_days)
    entry.retire_before(cutoff_date)
    log.info("retired the dates before %s of %s", cutoff_date, entry.identifier)
    return report
