"""Storage monitoring: the size of each storage area over time, and when the event table was last updated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shoptrail.functions.instants import utc_date
from shoptrail.functions.object_keys import parse_partition_date
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.listings import (
    RAW_AREA,
    RAW_RETENTION_DAYS,
    RESULT_RETENTION_DAYS,
)
from shoptrail.sources.scratch import materialize

TABLE_PREFIX = "transformed/"


def storage_size_alarm(inventory: DataFrame, limit_bytes: int) -> DataFrame:
    """Compute each storage area's daily size, from its oldest object to the newest object in any area.

    ``overdue_bytes`` is the size that retention should have deleted by the following midnight, and ``alarm`` is true
    when the total exceeds the limit. Each area has one row per date, which bounds the size of its window partition.
    """
    daily_bytes = inventory.groupBy(
        "area", utc_date("modified_at").alias("size_date")
    ).agg(F.sum("size_bytes").alias("added"))
    daily_bytes = materialize(daily_bytes, "added")
    start_dates = daily_bytes.groupBy("area").agg(F.min("size_date").alias("first"))
    date_ranges = start_dates.withColumn(
        "last", daily_bytes.select(F.max("size_date")).scalar()
    )
    date_spine = date_ranges.select(
        "area", explode(sequence("first", "last")).alias("size_date")
    )

    def cumulative_bytes(min_age_days: int) -> Column:
        area_window = Window.partitionBy("area").orderBy("size_date")
        return F.sum("added").over(
            area_window.rowsBetween(Window.unboundedPreceding, -min_age_days)
        )

    area = col("area")
    overdue_bytes = when(area == RAW_AREA, cumulative_bytes(RAW_RETENTION_DAYS))
    overdue_bytes = overdue_bytes.when(
        area == "results", cumulative_bytes(RESULT_RETENTION_DAYS)
    )
    return date_spine.join(daily_bytes, ["area", "size_date"], "left").select(
        "area",
        "size_date",
        zeroifnull("added").alias("added_bytes"),
        cumulative_bytes(0).alias("total_bytes"),
        zeroifnull(overdue_bytes).alias("overdue_bytes"),
        (cumulative_bytes(0) > limit_bytes).alias("alarm"),
    )


def table_last_updated(
    listing: DataFrame, catalog_partitions: DataFrame, prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Return the last write and registration times for each partition date in the file listing or the catalog.

    ``state`` is empty, unregistered, changed (files were written after registration) or current. Files without a
    partition date are grouped under null, and zero-byte files are ignored.
    """
    partition_date = parse_partition_date("object_key").alias("partition_date")
    data_files = listing.filter(
        col("object_key").startswith(prefix) & (col("size_bytes") > 0)
    ).select("*", partition_date)
    registrations = catalog_partitions.groupBy(
        parse_partition_date("folder").alias("partition_date")
    )
    registrations = registrations.agg(
        F.max("registered_at").alias("registered_at")
    ).dropna()
    modified_since_registration = coalesce(
        col("modified_at") > col("registered_at"), lit(True)
    )
    partition_stats = (
        salted_join(
            data_files, registrations, ["partition_date"], "left", salt_by="object_key"
        )
        .unionByName(registrations, allowMissingColumns=True)
        .groupBy("partition_date")
        .agg(
            count("object_key").alias("data_files"),
            F.max("modified_at").alias("last_updated"),
            F.max("registered_at").alias("registered_at"),
            count(when(modified_since_registration, col("object_key"))).alias(
                "files_since_registered"
            ),
        )
    )
    partition_stats = materialize(partition_stats, "dates")
    state = (
        when(col("data_files") == 0, "empty")
        .when(col("registered_at").isNull(), "unregistered")
        .when(col("files_since_registered") > 0, "changed")
        .otherwise("current")
    )
    return partition_stats.withColumns(
        {
            "state": state,
            "table_updated_at": partition_stats.select(F.max("last_updated")).scalar(),
        }
    )
