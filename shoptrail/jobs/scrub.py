"""Mask e-mail and IP addresses in the page URLs of the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoptrail.functions.privacy import count_emails, count_ips, mask_addresses
from shoptrail.schema import PARTITION_COLUMNS
from shoptrail.sources.tables import Table


def scrub_page_urls(events: DataFrame, target_path: str) -> DataFrame:
    """Write all enriched events to a new table, with masked URLs, and return the rows whose URL changed.

    As an audit trail, each row of the new table records how many addresses of each kind were masked.
    """
    is_unchanged = col("masked_url").eqNullSafe(col("page_url"))
    output_columns = {
        "emails_masked": when(is_unchanged, 0).otherwise(count_emails("page_url")),
        "ips_masked": when(is_unchanged, 0).otherwise(count_ips("page_url")),
        "page_url": col("masked_url"),
    }
    scrubbed = (
        events.withColumn("masked_url", mask_addresses("page_url"))
        .withColumns(output_columns)
        .drop("masked_url")
    )
    target = Table(events.sparkSession, target_path, scrubbed.schema, PARTITION_COLUMNS)
    target.replace(scrubbed)
    return (
        target.read()
        .filter((col("emails_masked") > 0) | (col("ips_masked") > 0))
        .select(
            "event_id",
            "event_timestamp",
            col("page_url").alias("masked_url"),
            "emails_masked",
            "ips_masked",
        )
    )
