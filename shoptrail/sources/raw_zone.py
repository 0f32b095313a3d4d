"""The raw zone: unmodified input lines in gzip files, partitioned by arrival date as ``year=YYYY/month=MM/day=DD``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    octet_length,
    split,
)

from shoptrail.functions.instants import DAY, date_parts, time_bucket_index, utc_date
from shoptrail.functions.object_keys import parse_partition_date
from shoptrail.schema import PARTITION_COLUMNS
from shoptrail.sources.commits import Commit, Committer
from shoptrail.sources.objects import read_text_blocks

MAX_FILE_BYTES = 5 * 1024 * 1024


class RawZone:
    """Read and write access to the raw zone, for use by its writer.

    Files are capped at ``max_file_bytes`` uncompressed, unless they contain a single line. The cap also keeps
    downstream reads parallel, since gzip files are not splittable.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_file_bytes: int = MAX_FILE_BYTES
    ):
        self._spark = spark
        self._max_file_bytes = max_file_bytes
        self._committer = Committer(spark, path, len(PARTITION_COLUMNS))
        self.path = self._committer.folder.path

    def read(self, partitions: Sequence[str] = ("",)) -> DataFrame:
        """Recover any interrupted write, then read the whole zone or the given partitions with :func:`read_lines`."""
        self._committer.recover()
        return read_lines(
            self._spark, list(map(self._committer.folder.path_of, partitions))
        )

    def land(
        self, lines: DataFrame, commit: str | None = None, replacing: Sequence[str] = ()
    ) -> Commit:
        """Append each ``line_text`` to its ``arrived_at`` date partition, idempotently per ``commit`` name.

        Partitions listed in ``replacing`` are overwritten.
        """

        def write(staging_path: str) -> int:
            observation = Observation()
            files = (
                _pack_lines_into_files(lines, self._max_file_bytes)
                .observe(observation, F.sum("lines").alias("lines"))
                .drop("lines")
            )
            files.write.partitionBy(*PARTITION_COLUMNS).option(
                "maxRecordsPerFile", 1
            ).text(staging_path, compression="gzip")
            return observation.get["lines"] or 0

        return self._committer.commit(write, commit, replacing)


def land_lines(
    lines: DataFrame,
    path: str,
    commit: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> Commit:
    """Append lines to the raw zone at ``path``. See :meth:`RawZone.land`."""
    return RawZone(lines.sparkSession, path, max_file_bytes).land(lines, commit)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all lines under ``path`` as ``line_text``, ``source_file``, ``arrival_date`` and ``readable``.

    Files ending in ``.gz`` are read as gzip and all others as plain text, up to 2 GB each. The arrival date comes from
    the partition path, falling back to the file's modification time. A file with corrupt gzip or invalid UTF-8 yields
    one blank row with ``readable`` set to false.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    objects = files.select(
        col("_metadata.file_path").alias("object_key"),
        col("content").alias("file_bytes"),
        coalesce(parse_partition_date("path"), utc_date("modificationTime")).alias(
            "arrival_date"
        ),
    )
    blocks = read_text_blocks(objects, keep=["arrival_date"]).filter(
        ~col("text_bytes").eqNullSafe(0)
    )
    return blocks.select(
        explode(split("text", "\n")).alias("line_text"),
        col("object_key").alias("source_file"),
        "arrival_date",
        col("text_bytes").isNotNull().alias("readable"),
    )


def compute_zone_stats(spark: SparkSession, path: str) -> DataFrame:
    """Scan the files and return the line count, uncompressed bytes and file count per date partition."""
    file_stats = (
        read_lines(spark, path)
        .filter("readable")
        .groupBy("source_file")
        .agg(
            count("*").alias("lines"),
            F.sum(octet_length("line_text") + 1).alias("bytes"),
        )
        .withColumn("date", parse_partition_date("source_file"))
    )
    return (
        file_stats.withColumns(date_parts(col("date")))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("text_bytes"),
            count("*").alias("file_count"),
        )
    )


def _pack_lines_into_files(lines: DataFrame, max_file_bytes: int) -> DataFrame:
    """Return one row per output file: ``text`` without the trailing newline, ``lines`` count and partition columns.

    Spark's writer can cap files by row count but not by size, and a windowed running total would
    shuffle every line. Instead, each task packs its own input lines into files, one date at a time.
    """

    # Nested so that these functions are pickled by value and executors do not need to import this package.
    def build_file_record(rows: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(rows)], rows["line_text"]), b"\n"
        )
        return pa.record_batch(
            {"text": text, "lines": [len(rows)], "epoch_day": rows["epoch_day"][:1]}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.concat_batches([*pending_batches, batch])
            days = rows["epoch_day"].to_numpy()
            offsets = np.append(
                0, (pc.binary_length(rows["line_text"]).to_numpy() + 1).cumsum()
            )
            # For a file starting at each line, the index of the last line that fits. A file always gets at least one.
            last_indices = np.maximum(
                offsets.searchsorted(offsets[:-1] + max_file_bytes, "right") - 2,
                np.arange(len(rows)),
            )
            stops = np.minimum(last_indices + 1, days.searchsorted(days, "right"))
            start = 0
            while stops[start] < len(rows):
                yield build_file_record(rows[start : stops[start]])
                start = stops[start]
            pending_batches = [rows[start:]]
        yield from map(build_file_record, pending_batches)

    return (
        lines.select(
            time_bucket_index("arrived_at", DAY).alias("epoch_day"),
            col("line_text").cast("binary"),
        )
        .sortWithinPartitions("epoch_day")
        .mapInArrow(pack_batches, "text binary, lines long, epoch_day long")
        .withColumns(date_parts(date_from_unix_date("epoch_day")))
        .select(col("text").cast("string"), "lines", *PARTITION_COLUMNS)
    )
