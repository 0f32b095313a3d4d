"""Fault injection helpers that crash a job partway through its file operations."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from shoptrail.sources.filesystem import Folder


class Crash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at_move(
    number: int, counts: Callable[[str], bool] = lambda target: True
) -> Iterator[None]:
    """Allow ``number`` moves whose target matches ``counts``, then fail the next match and every move after it."""
    original_move, lock, remaining = Folder.move, threading.Lock(), number

    def failing_move(folder: Folder, source: str, target: str) -> None:
        nonlocal remaining
        with lock:
            remaining -= counts(target)
            if remaining < 0:
                raise Crash(f"stopped before moving {source}")
            original_move(folder, source, target)

    with patch.object(Folder, "move", failing_move):
        yield


def is_journal_step(target: str) -> bool:
    """Return whether the move records a commit decision or marks a commit as complete."""
    return target.endswith(".json")
