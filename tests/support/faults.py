"""Fault injection for simulating an application crash at a chosen point in a job."""

import itertools
from contextlib import contextmanager
from unittest import mock

from sessionweave.sources.files import FileSystem


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_move(n_moves: int):
    """Patch ``FileSystem.move`` to raise ``SimulatedCrash`` on every call after the first ``n_moves``."""
    original_move = FileSystem.move
    call_counter = itertools.count()

    def move_or_crash(self, source, target):
        if next(call_counter) >= n_moves:
            raise SimulatedCrash
        original_move(self, source, target)

    with mock.patch.object(FileSystem, "move", move_or_crash):
        yield
