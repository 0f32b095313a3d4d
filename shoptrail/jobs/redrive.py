"""Redrive raw files that never reached the event table by reissuing their notifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, url_encode, xxhash64

_SIGN_BIT = -(2**63)


def build_redrive_notifications(raw_listing: DataFrame, audit: DataFrame) -> DataFrame:
    """Build a new notification for each raw object that has no successful run in the processing ``audit``.

    The per-file transform is idempotent per object, so these notifications can be added to its input at any
    time. Their ids are deterministic, and negative to distinguish them from the object store's own ids.
    """
    unprocessed = raw_listing.join(
        audit.filter(col("ok_runs") == 0), "object_key", "left_semi"
    )
    return unprocessed.select(
        xxhash64("object_key").bitwiseOR(_SIGN_BIT).alias("notice_id"),
        col("modified_at").alias("sent_at"),
        array(url_encode("object_key")).alias("object_keys"),
    )
