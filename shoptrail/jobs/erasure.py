"""Erasure of user data from the event table and from the raw zone, which still contains unmasked addresses.

Only affected partitions are rewritten, in one commit per dataset, so an interrupted run is safe to retry. Superseded
files are deleted if the same writer created them. Files from earlier runs are moved to the dataset's
``_journal/replaced`` directory, and erasure is not complete until the dataset's owner empties it.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    timestamp_micros,
    unix_date,
)

from shoptrail.functions.instants import DAY, date_parts
from shoptrail.functions.object_keys import build_partition_path
from shoptrail.functions.text import non_empty
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.lines import CORRUPT_LINE, has_status, parse_lines
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.scratch import spooled
from shoptrail.sources.tables import Table, row_position_hash

log = logging.getLogger(__name__)


def erase_from_table(table: Table, users_df: DataFrame) -> list[str]:
    """Delete all rows for each ``user_id`` in ``users_df``, which can be any size. Returns the rewritten partitions."""
    user_ids_df = users_df.select("user_id").distinct()
    user_partitions_df = table.read().select("user_id", *table.partition_by).distinct()
    if partitions := table.partitions_of(
        user_partitions_df.join(user_ids_df, "user_id", "left_semi")
    ):
        df = table.read(partitions, added_columns=True)
        retained_df = salted_join(
            df.withColumn("_row", row_position_hash(df)),
            user_ids_df,
            ["user_id"],
            "anti",
            salt_by="_row",
        )
        table.replace(retained_df.select(*df.columns), partitions)
    log.info("erased users from %d folders of %s", len(partitions), table.path)
    return partitions


def erase_from_raw_zone(zone: RawZone, users_df: DataFrame) -> list[str]:
    """Delete the users' events, valid or not, and corrupt lines containing their ids. Returns the rewritten partitions.

    Raises ``ValueError`` if a line to erase is outside the zone's date partitions or shares a partition with an
    unreadable file, since that directory cannot be rewritten without data loss.
    """
    parsed_df = parse_lines(zone.read()).withColumns(date_parts(col("arrival_date")))
    lines_df = parsed_df.select(
        monotonically_increasing_id().alias("line"),
        build_partition_path().alias("folder"),
        regexp_extract("source_file", "([^/]*/[^/]*/[^/]*)/[^/]*$", 1).alias("lies_in"),
        timestamp_micros(unix_date("arrival_date").cast("long") * DAY).alias(
            "arrived_at"
        ),
        has_status(CORRUPT_LINE).alias("corrupt"),
        *("readable", "user_id", "line_text"),
    )
    with spooled(lines_df, "raw-lines") as lines_df, spooled(
        _find_user_lines(lines_df, users_df), "erased"
    ) as to_erase_df:
        in_expected_partition = col("folder") == col("lies_in")
        partitions = dict(
            to_erase_df.groupBy("folder").agg(F.min(in_expected_partition)).collect()
        )
        affected_df = lines_df.filter(
            in_expected_partition & col("folder").isin(*partitions)
        )
        if (
            not all(partitions.values())
            or not affected_df.filter("NOT readable").isEmpty()
        ):
            raise ValueError(
                f"{zone.path} has lines to erase outside its date folders, or beside unreadable files"
            )
        if partitions:
            zone.land(
                affected_df.join(to_erase_df, "line", "left_anti"),
                replacing=sorted(partitions),
            )
    log.info("erased users from %d folders of %s", len(partitions), zone.path)
    return sorted(partitions)


def _find_user_lines(lines_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Find the users' events, and the corrupt lines that contain one of their ids between non-word characters.

    A matching line must contain the id's first word as a whole token, so that word serves as the join key. Each
    line is then regex-matched only against ids whose first word it contains, and ids with no word characters.
    """
    user_ids_df = users_df.select("user_id").distinct()
    location_cols = ["line", "folder", "lies_in"]
    events_df = salted_join(
        lines_df.select(*location_cols, "user_id"),
        user_ids_df,
        ["user_id"],
        "semi",
        salt_by="line",
    )

    tokens = explode(array_union(split("line_text", r"\W+"), lit([""])))
    escaped_id = regexp_replace("user_id", r"(\p{Punct})", r"\\$1")
    patterns_df = user_ids_df.filter(non_empty("user_id")).select(
        regexp_extract("user_id", r"\w+", 0).alias("word"),
        concat(lit(r"(?<!\w)"), escaped_id, lit(r"(?!\w)")).alias("pattern"),
    )
    corrupt_df = lines_df.filter("corrupt")
    candidates_df = salted_join(
        corrupt_df.select("line", tokens.alias("word")),
        patterns_df,
        ["word"],
        salt_by="line",
    )
    matches_df = corrupt_df.join(candidates_df, "line").filter(
        regexp_like("line_text", "pattern")
    )
    return events_df.select(*location_cols).union(matches_df.select(*location_cols))
