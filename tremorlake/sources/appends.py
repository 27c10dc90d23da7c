"""Atomic, idempotent appends that tolerate job interruptions and restarts.

Spark stages the batch in the target's journal. A commit plan listing the files to move is then written, and the files
are moved concurrently, each exactly once. The target is untouched until the plan exists. If a job is interrupted after
that, the next writer rolls the batch forward if it has a batch ID, making a retry a no-op, and rolls it back otherwise.
A batch's commit marker is written only after all its files are in place.
"""

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.journal import JournalEntry, Journal, RenameFn, WriteFn

_COMMIT_MARKER_PREFIX = "batch-"


class IdempotentAppender:
    """Appends batches to the ``target`` directory, calling ``on_publish`` after each batch's files are in place."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        journal_dir: str | None = None,
        on_publish: Callable[[], None] = lambda: None,
    ) -> None:
        self._files = FileSystemClient(spark, target)
        self._confirm = on_publish
        self._journal = Journal(self._files, target, "appends", journal_dir)

    def add(
        self, batch_id: str | None, write_fn: WriteFn, rename_fn: RenameFn | None = None
    ) -> bool:
        """Atomically append the files that ``write_fn(staging_dir)`` produces. Return whether this call added them.

        An already committed ``batch_id`` is skipped. Without a batch ID, every call appends.
        """
        self.settle()
        if batch_id and self.has(batch_id):
            return False
        entry = self._journal.stage(write_fn)
        plan = entry.begin(rename_fn, batch_id=batch_id)
        try:
            self._files.move_all(entry.moves(plan))
            self._confirm()
        except Exception:
            self._take_back(entry, plan)
            entry.discard()
            raise
        self._record(plan)
        entry.discard()
        return True

    def settle(self) -> None:
        """Roll forward or roll back any append left incomplete by an interrupted run."""
        for entry in self._journal.unfinished():
            plan = entry.plan()
            if not plan["batch_id"]:
                self._take_back(entry, plan)
            elif not self.has(plan["batch_id"]):
                entry.move_the_rest(plan)
                self._confirm()
                self._record(plan)
            entry.mark_finished()

    def has(self, batch_id: str) -> bool:
        return self._files.exists(self._receipt(batch_id))

    def batch_ids(self) -> set[str]:
        marker_names = self._files.names(f"{self._journal.root}/batches")
        return {
            unquote(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in marker_names
        }

    def paths_of(self, batch_id: str) -> list[str]:
        """Return the files and whole directories added by a committed batch, relative to the target."""
        return self._files.read_note(self._receipt(batch_id))

    def paths_under_way(self) -> set[str]:
        """Return the destination paths of in-progress or interrupted appends, relative to the target."""
        return {
            path
            for entry in self._journal.unfinished()
            for path in entry.plan()["moves"].values()
        }

    def _take_back(self, entry: JournalEntry, plan: dict) -> None:
        self._files.move_all(
            [
                (final, staged)
                for staged, final in entry.moves(plan)
                if not self._files.exists(staged)
            ]
        )

    def _receipt(self, batch_id: str) -> str:
        return f"{self._journal.root}/batches/{_COMMIT_MARKER_PREFIX}{quote(batch_id, safe='')}"

    def _record(self, plan: dict) -> None:
        if plan["batch_id"]:
            self._files.write_note(
                self._receipt(plan["batch_id"]), list(plan["moves"].values())
            )
