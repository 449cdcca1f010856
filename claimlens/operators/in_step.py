"""Processes of one task that work in step and exchange arrays in shared memory.

For work whose steps depend on each other, so that Spark cannot deal them out as
tasks.  Every process runs the same function on its own part.  The helpers are
started afresh instead of forked, as a fork keeps locks that another thread of the
worker holds at that moment.
"""

from __future__ import annotations

import mmap
import os
import pickle
import subprocess
import sys
import tempfile
from collections.abc import Callable

import numpy as np


class Exchange:
    """Gives every process the arrays of all, stacked in the order of their numbers."""

    def __init__(self, memory: int, number: int, count: int, most: int, pipes: list[tuple[int, int]]):
        # Two places in turn: while one process still reads, another may write its next array.
        self.places = np.frombuffer(mmap.mmap(memory, 16 * count * most)).reshape(2, count, most)
        self.number, self.pipes, self.turn = number, pipes, 0

    def _wait(self, source: int) -> None:
        if not os.read(source, 1):
            raise RuntimeError("a process that shares this task's work has ended")

    def __call__(self, value: np.ndarray) -> np.ndarray:
        """The result is to be read before the next call."""
        self.turn = 1 - self.turn
        place = self.places[self.turn, :, :value.size]
        place[self.number] = value.ravel()
        if self.number:
            # A helper reports to the first process and waits for its word.
            (source, target), = self.pipes
            os.write(target, b".")
            self._wait(source)
        else:
            for source, _ in self.pipes:
                self._wait(source)
            for _, target in self.pipes:
                os.write(target, b".")
        return place.reshape(-1, *value.shape)


def run_in_step(work: Callable, parts: list[tuple], most: int):
    """Run ``work(*part, exchange)`` in one process per part; returns the first one's result.

    ``work`` is a function of an importable module; arrays to exchange have up to ``most`` doubles.
    """
    count, helpers = len(parts), []
    with tempfile.TemporaryFile() as memory:
        memory.truncate(16 * count * most)
        env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
        try:
            for _ in parts[1:]:
                helpers.append(subprocess.Popen([sys.executable, "-m", __name__], stdin=subprocess.PIPE, stdout=subprocess.PIPE,
                                                pass_fds=[memory.fileno()], env=env))
            for number, helper in enumerate(helpers, 1):
                pickle.dump((work, parts[number], memory.fileno(), number, count, most), helper.stdin)
                helper.stdin.flush()
            pipes = [(h.stdout.fileno(), h.stdin.fileno()) for h in helpers]
            return work(*parts[0], Exchange(memory.fileno(), 0, count, most, pipes))
        finally:
            for helper in helpers:
                helper.kill()
                helper.communicate()


def _help() -> None:
    work, part, *shared = pickle.load(sys.stdin.buffer)
    work(*part, Exchange(*shared, [(sys.stdin.fileno(), sys.stdout.fileno())]))


if __name__ == "__main__":
    _help()
