"""Delivery of the event stream into the raw zone."""

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.filesystem import Folder
from shoptrail.sources.raw_zone import MAX_FILE_BYTES, land_lines
from shoptrail.streaming.runtime import Schedule, start

_POLL_INTERVAL_SECONDS = 1


def deliver_raw_zone(
    lines: DataFrame,
    schedule: Schedule,
    raw_path: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> StreamingQuery:
    """Write every line exactly once, unparsed and unmodified, to gzip files partitioned by arrival date.

    Files roll over at the end of each micro-batch or before they would exceed ``max_file_bytes``.
    """
    return start(
        lines.select("arrived_at", "line_text"),
        schedule,
        lambda batch, commit: land_lines(batch, raw_path, commit, max_file_bytes),
    )


def deliver_when_due(
    lines: DataFrame,
    arrivals_path: str,
    schedule: Schedule,
    raw_path: str,
    stop: threading.Event,
    flush_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Flush after each trigger interval or ``flush_bytes`` of new data, whichever comes first, until ``stop`` is set.

    Spark has no size-based trigger, so each flush is a catch-up run of :func:`deliver_raw_zone`. ``lines`` is the
    stream of files under ``arrivals_path``, and their on-disk size counts toward ``flush_bytes``.
    """
    arrivals = Folder(lines.sparkSession, arrivals_path)
    while not stop.is_set():
        deadline = time.monotonic() + schedule.interval_seconds
        size_threshold = arrivals.size() + flush_bytes
        deliver_raw_zone(
            lines, Schedule(schedule.checkpoint, catch_up=True), raw_path
        ).awaitTermination()
        if schedule.catch_up:
            return
        while (
            time.monotonic() < deadline
            and arrivals.size() < size_threshold
            and not stop.is_set()
        ):
            stop.wait(_POLL_INTERVAL_SECONDS)
