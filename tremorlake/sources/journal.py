"""Write-ahead journal of pending changes to a directory, hidden from readers and recoverable after a restart."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from tremorlake.sources.files import FileSystemClient

# Writes rows with Spark into the given new directory.
WriteFn = Callable[[str], None]
# Maps a staged file's path to its target path, each relative to its own directory.
RenameFn = Callable[[str], str]


@dataclass(frozen=True)
class JournalEntry:
    """A single change: data files staged under ``rows`` and, once they are fully written, a commit plan."""

    files: FileSystemClient
    path: str
    target: str

    @property
    def rows(self) -> str:
        return f"{self.path}/rows"

    def begin(self, rename_fn: RenameFn | None, **metadata: Any) -> dict:
        """Persist and return the commit plan. If the run is interrupted after this, the next run recovers it."""
        self.files.make_folder(self.target)
        names = (
            self.files.sizes(self.rows)
            if rename_fn
            else self.files.missing(self.rows, self.target)
        )
        plan = {
            "moves": {name: rename_fn(name) if rename_fn else name for name in names},
            **metadata,
        }
        self.files.write_note(f"{self.path}/plan.json", plan)
        return plan

    def plan(self) -> dict:
        return self.files.read_note(f"{self.path}/plan.json")

    def moves(self, plan: dict) -> list[tuple[str, str]]:
        return [
            (f"{self.rows}/{src}", f"{self.target}/{dst}")
            for src, dst in plan["moves"].items()
        ]

    def move_the_rest(self, plan: dict) -> None:
        """Finish an interrupted run's moves. Raises before moving anything if a file is neither staged nor moved."""
        pending_moves = {
            src: dst for src, dst in self.moves(plan) if self.files.exists(src)
        }
        for src, dst in self.moves(plan):
            if src not in pending_moves and not self.files.exists(dst):
                raise FileNotFoundError(
                    f"a stopped write to {self.target} can't be finished: {src} is lost"
                )
        self.files.move_all(list(pending_moves.items()))

    def is_unfinished(self) -> bool:
        return self.files.exists(f"{self.path}/plan.json") and not self.files.exists(
            f"{self.path}/finished.json"
        )

    def mark_finished(self) -> None:
        """Mark an earlier run's entry as finished. Its files are kept because this run doesn't own them."""
        self.files.write_note(f"{self.path}/finished.json", True)

    def discard(self) -> None:
        """Delete an entry created by this run. The plan is deleted first so it never outlives its staged files."""
        self.files.remove(f"{self.path}/plan.json")
        self.files.remove(self.path)


class Journal:
    """Journal of one ``kind`` of change to the ``target`` directory, stored in ``root`` or ``<target>.journal``."""

    def __init__(
        self, files: FileSystemClient, target: str, kind: str, root: str | None = None
    ) -> None:
        self.root = root or f"{target.rstrip('/')}.journal"
        self._files, self._target, self._entries = files, target, f"{self.root}/{kind}"

    def stage(self, write_fn: WriteFn) -> JournalEntry:
        """Create an entry and stage the output of ``write_fn`` in it."""
        entry = self._entry(uuid.uuid4().hex)
        try:
            write_fn(entry.rows)
        except Exception:
            entry.discard()
            raise
        return entry

    def unfinished(self) -> list[JournalEntry]:
        return [
            entry
            for entry in map(self._entry, self._files.names(self._entries))
            if entry.is_unfinished()
        ]

    def _entry(self, entry_id: str) -> JournalEntry:
        return JournalEntry(self._files, f"{self._entries}/{entry_id}", self._target)
