"""Fault-injection stores that simulate a crash during or after a commit."""

from __future__ import annotations

from itertools import count

from tillflow.streaming.store import Store


class SimulatedCrash(RuntimeError):
    pass


class CrashAfterCommit(Store):
    """Crash after the batch is committed but before the stream checkpoints it, so it is replayed on restart."""

    def commit(self, *args) -> None:
        super().commit(*args)
        raise SimulatedCrash("made-up crash")


class CrashBeforeMove(Store):
    """Crash mid-commit, just before the file move at the zero-based ``move_index``."""

    def __init__(self, spark, path: str, move_index: int = 2):
        super().__init__(spark, path)
        original_move = self.files.move
        move_counter = count()

        def move_or_crash(source: str, target: str) -> None:
            if next(move_counter) == move_index:
                raise SimulatedCrash("made-up crash")
            original_move(source, target)

        self.files.move = move_or_crash
