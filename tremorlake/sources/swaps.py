"""Crash-safe replacement of files in a directory. The new files may derive from the old and are written only once.

Spark stages the new files in the directory's journal. A commit plan then records both sets, the old files are moved out
and the new ones moved in. After a crash, the next job to write the directory finishes the moves. Other files are
untouched.

Old files are never deleted. They are archived in ``<target>.replaced/<timestamp>`` for as long as the owner wants to be
able to roll back.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tremorlake.sources.files import FileSystemClient, make_file_timestamp
from tremorlake.sources.journal import Journal, RenameFn, WriteFn


class FileReplacements:
    """Manages journaled file replacements in the ``target`` directory."""

    def __init__(
        self, spark: SparkSession, target: str, journal_path: str | None = None
    ) -> None:
        self._files = FileSystemClient(spark, target)
        self._target = target.rstrip("/")
        self._journal = Journal(self._files, target, "swaps", journal_path)

    def replace(
        self,
        old_paths: Iterable[str],
        write_fn: WriteFn,
        rename_fn: RenameFn | None = None,
    ) -> None:
        """Replace ``old_paths``, given relative to the target, with the files written by ``write_fn(staging_dir)``."""
        entry = self._journal.stage(write_fn)
        plan = entry.begin(rename_fn, old=list(old_paths), stamp=make_file_timestamp())
        self._files.move_all(self._moves_out(plan))
        self._files.move_all(entry.moves(plan))
        entry.discard()

    def settle(self) -> None:
        """Complete any replacement left unfinished by an interrupted run."""
        for entry in self._journal.unfinished():
            plan = entry.plan()
            entry.move_the_rest(plan)
            self._files.move_all(
                [move for move in self._moves_out(plan) if self._files.exists(move[0])]
            )
            entry.mark_finished()

    def require_settled(self) -> None:
        """Raise if a replacement is in progress or was interrupted, because rows may be missing or duplicated."""
        if self._journal.unfinished():
            raise RuntimeError(
                f"{self._target} has an unfinished rewrite; run the job that writes it again"
            )

    def _moves_out(self, plan: dict) -> list[tuple[str, str]]:
        return [
            (
                f"{self._target}/{name}",
                f"{self._target}.replaced/{plan['stamp']}/{name}",
            )
            for name in plan["old"]
        ]
