"""A crash-safe, exactly-once commit protocol for writes to a partitioned folder.

Spark's ``append`` duplicates rows when a batch is replayed, and its ``overwrite`` deletes a partition
before the replacement is in place. Here Spark writes to a hidden staging folder instead. A single rename of
a small manifest is the commit point, after which the files are moved into place. If the run fails before
that rename, the data is unchanged; if it fails later, the next run completes the moves.

    _journal/staged/<attempt>/     files being written
    _journal/pending.json          manifest of the commit whose files are being moved
    _journal/done/<name>.json      manifests of completed commits
    _journal/replaced/<attempt>/   superseded files from earlier runs

Superseded files are deleted only if the same writer wrote them. All others are archived under ``replaced``,
for the folder's owner to restore or expire. Old files are removed before new ones are published, so readers
never see duplicates, and :func:`has_pending_rewrite` tells readers when rows may be missing. Concurrent writers
to the same folder are not supported.
"""

import json
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from shoptrail.sources.filesystem import Folder

_PENDING_COMMIT_PATH = "_journal/pending.json"
_MAX_PARALLEL_MOVES = 8
# Spark puts the same UUID in every file name of a write. A writer tracks its most recent IDs to identify its own files.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
_MAX_TRACKED_WRITES = 10_000


@dataclass(frozen=True)
class Commit:
    """The manifest of one write: its row count, the partitions written and the files superseded."""

    name: str
    attempt: str
    rows: int
    partitions: list[str]
    superseded: list[str]


class Committer:
    """Commits writes to a folder with ``depth`` levels of partitioning."""

    def __init__(self, spark: SparkSession, path: str, depth: int):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._depth = depth
        self._own_writes: deque[str] = deque(maxlen=_MAX_TRACKED_WRITES)

    def recover(self) -> None:
        """Roll forward any pending commit left by an interrupted run."""
        if self.folder.exists(_PENDING_COMMIT_PATH):
            commit = self._read(_PENDING_COMMIT_PATH)
            self._apply(
                commit, self.folder.files(_staging_path(commit.attempt), self._depth)
            )

    def find(self, name: str | None) -> Commit | None:
        """Recover any pending commit, then return the commit called ``name``, or None if there is none."""
        self.recover()
        return (
            self._read(_completed_commit_path(name))
            if name and self.folder.exists(_completed_commit_path(name))
            else None
        )

    def data_files(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the current data files in the given partitions, or in all partitions by default."""
        if partitions is None:
            return self.folder.files(depth=self._depth)
        return [
            f"{partition}/{name}"
            for partition in partitions
            for name in self.folder.files(partition)
        ]

    def commit(
        self,
        write_fn: Callable[[str], int],
        name: str | None = None,
        replacing: Sequence[str] | None = (),
    ) -> Commit:
        """Call ``write_fn`` with a staging path and publish its output. ``write_fn`` must return the row count.

        The output overwrites the partitions in ``replacing``, or all files if that is None.
        Named commits are idempotent: if ``name`` already exists, nothing is written and its manifest is returned.
        """
        if existing_commit := self.find(name):
            return existing_commit
        attempt_id = uuid.uuid4().hex
        staging_dir = _staging_path(attempt_id)
        superseded = self.data_files(replacing)
        if replacing is None and not all(
            posixpath.basename(file).startswith("part-") for file in superseded
        ):
            raise ValueError(
                f"{self.folder.path} holds more than an earlier output; choose a folder of its own"
            )
        row_count = write_fn(self.folder.path_of(staging_dir))
        files = self.folder.files(staging_dir, self._depth)
        commit = Commit(
            name or attempt_id,
            attempt_id,
            row_count,
            sorted(set(map(posixpath.dirname, files))),
            superseded,
        )
        self.folder.write_text(
            f"{staging_dir}/_commit.json", json.dumps(asdict(commit))
        )
        self.folder.move(f"{staging_dir}/_commit.json", _PENDING_COMMIT_PATH)
        self._own_writes.extend(
            {write_id for file in files for write_id in _WRITE_ID_PATTERN.findall(file)}
        )
        self._apply(commit, files)
        self.folder.remove_own(staging_dir)
        return commit

    def _apply(self, commit: Commit, staged_files: list[str]) -> None:
        def publish(name: str) -> None:
            self.folder.move(f"{_staging_path(commit.attempt)}/{name}", name)

        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    partial(self._retire, commit, set(self._own_writes)),
                    commit.superseded,
                )
            )
            list(pool.map(publish, self._outermost_new(staged_files)))
        self.folder.move(_PENDING_COMMIT_PATH, _completed_commit_path(commit.name))
        if commit.superseded:
            # Spark caches file listings per catalog table and cannot look a table up by path, so invalidate them all.
            self._spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()

    def _outermost_new(self, files: list[str]) -> set[str]:
        """Return the paths to move to publish ``files``. A new folder is moved whole, in a single rename."""
        exists = cache(self.folder.exists)
        return {
            next(
                (
                    folder
                    for folder in accumulate(file.split("/")[:-1], posixpath.join)
                    if not exists(folder)
                ),
                file,
            )
            for file in files
        }

    def _retire(self, commit: Commit, own_write_ids: set[str], file: str) -> None:
        if own_write_ids.intersection(_WRITE_ID_PATTERN.findall(file)):
            self.folder.remove_own(file)
        elif self.folder.exists(file):
            self.folder.move(file, f"_journal/replaced/{commit.attempt}/{file}")

    def _read(self, name: str) -> Commit:
        return Commit(**json.loads(self.folder.read_text(name)))


def has_pending_rewrite(folder: Folder) -> bool:
    """Return whether the folder has a pending commit that replaces existing files."""
    try:
        return folder.exists(_PENDING_COMMIT_PATH) and bool(
            json.loads(folder.read_text(_PENDING_COMMIT_PATH))["superseded"]
        )
    except Py4JJavaError:
        if folder.exists(_PENDING_COMMIT_PATH):
            raise
        return False


def _staging_path(attempt_id: str) -> str:
    return f"_journal/staged/{attempt_id}"


def _completed_commit_path(name: str) -> str:
    return f"_journal/done/{name}.json"
