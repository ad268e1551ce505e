"""A write-ahead journal for all-or-nothing changes to directories of files.

Spark's own append is not safe to retry: the next write picks up task output left by a killed application,
and the rows are not committed together with their input markers. Jobs therefore write to a hidden staging
directory, journal the renames and markers that will publish it, and only then apply them. A job that fails
before writing its journal entry leaves nothing visible; one that fails afterwards is completed by the next run.

No data is ever deleted. Replaced directories are archived under ``_journal/retired``. A directory should have one
writer at a time. There is no lock, but a job aborts if it detects that another has committed since it started.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote

from sessionweave.sources.files import FileSystem, TemporaryFolder, parallel_map

logger = logging.getLogger(__name__)


class UnfinishedChangeError(RuntimeError):
    """Raised when a table is read while a change to it is only partially applied."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another job modified a table after this job read it. This job published nothing."""


@dataclass(frozen=True)
class Change:
    """File operations committed together, in the order below. Combine changes to several tables with ``+``.

    Attributes:
        secure: Staged files that must be published before anything is archived, mapped to their target paths.
        retire: Visible directories, mapped to their hidden archive paths.
        publish: Staged files, mapped to their visible target paths.
        markers: Empty files to create once all rows are visible.
        unmark: Markers to remove at that point, mapped to their hidden archive paths.
        staging: Staging directories created by this run, to delete once they are empty. They are not
            journaled, so a run that recovers another run's change does not delete them.
    """

    secure: dict[str, str] = field(default_factory=dict)
    retire: dict[str, str] = field(default_factory=dict)
    publish: dict[str, str] = field(default_factory=dict)
    markers: list[str] = field(default_factory=list)
    unmark: dict[str, str] = field(default_factory=dict)
    staging: list[TemporaryFolder] = field(default_factory=list)

    def __add__(self, other: Change) -> Change:
        return Change(
            secure=self.secure | other.secure,
            retire=self.retire | other.retire,
            publish=self.publish | other.publish,
            markers=self.markers + other.markers,
            unmark=self.unmark | other.unmark,
            staging=self.staging + other.staging,
        )

    @property
    def files(self) -> list[str]:
        """The files that the change adds."""
        return [*self.secure.values(), *self.publish.values()]


def build_change_name(kind: str, *inputs: object) -> str:
    """Build a deterministic change name from a job's inputs, for use as an idempotency key."""
    return (
        f"{kind}-{hashlib.sha256(json.dumps(inputs, default=str).encode()).hexdigest()}"
    )


class Journal:
    """The write-ahead log of changes under one root directory."""

    def __init__(self, fs: FileSystem, root: str):
        self._fs = fs
        self._folder = f"{root}/_journal"
        self._known_changes: int | None = None

    def new_staging(self) -> TemporaryFolder:
        """Return a new staging directory, hidden from readers of the root."""
        return TemporaryFolder(self._fs, f"{self._folder}/staged", "files")

    def new_shelf(self) -> str:
        """Return the path of a new archive directory, hidden from readers of the root."""
        return f"{self._folder}/retired/{uuid.uuid4().hex}"

    def commit(self, change: Change, name: str | None = None) -> None:
        """Record a change and apply it. Pass a ``name`` to look it up later with ``is_committed``."""
        self._finish(self.record(change, name), change)
        parallel_map(TemporaryFolder.remove, change.staging)

    def record(self, change: Change, name: str | None = None) -> str:
        """Record a change without applying it. Once recorded, it will be applied by this run or the next."""
        entry = self._entry(name or uuid.uuid4().hex)
        temp_path = f"{self._folder}/staged/{uuid.uuid4().hex}.json"
        steps = {
            step: value for step, value in vars(change).items() if step != "staging"
        }
        self._fs.write_bytes(temp_path, json.dumps(steps).encode())
        self._claim_next_change()
        self._fs.move(temp_path, f"{self._folder}/pending/{entry}")
        return entry

    def move_files(self, change: Change) -> None:
        """Apply the outstanding renames of a recorded change."""
        parallel_map(self._move_once, change.secure.items())
        parallel_map(
            partial(self._retire_once, new_files=set(change.files)),
            change.retire.items(),
        )
        parallel_map(self._move_once, change.publish.items())

    def create_markers(self, markers: list[str]) -> None:
        """Create any markers that do not exist yet."""
        parallel_map(self._fs.touch, markers)

    def recover(self) -> None:
        """Replay pending changes left by earlier runs. Every job calls this first."""
        for entry in self._fs.children(f"{self._folder}/pending"):
            logger.warning("Finishing the interrupted change %s", entry.path)
            self._finish(
                entry.name, Change(**json.loads(self._fs.read_bytes(entry.path)))
            )
        self._known_changes = self._count_changes()

    def is_committed(self, name: str) -> bool:
        """Return whether the named change has been applied. Call ``recover`` first."""
        return self._fs.exists(f"{self._folder}/done/{self._entry(name)}")

    def require_settled(self) -> None:
        """Raise ``UnfinishedChangeError`` if a change is in progress or was interrupted."""
        if pending := self._fs.children(f"{self._folder}/pending"):
            raise UnfinishedChangeError(
                f"{pending[0].path} is unfinished; wait for its writer or run it again"
            )

    def _count_changes(self) -> int:
        """Read the change count from the name of the single file under ``count``, to avoid listing every change."""
        return max(
            (int(entry.name) for entry in self._fs.children(f"{self._folder}/count")),
            default=0,
        )

    def _claim_next_change(self) -> None:
        n_changes = self._count_changes()
        if self._known_changes not in (None, n_changes):
            raise ConcurrentChangeError(
                f"{self._folder} shows a change made while this job ran; run it again"
            )
        self._known_changes = n_changes + 1
        if n_changes:
            self._fs.rename(
                f"{self._folder}/count/{n_changes}",
                f"{self._folder}/count/{n_changes + 1}",
            )
        else:
            self._fs.write_bytes(f"{self._folder}/count/1", b"")

    def _finish(self, entry: str, change: Change) -> None:
        self.move_files(change)
        self.create_markers(change.markers)
        parallel_map(self._move_once, change.unmark.items())
        self._fs.move(f"{self._folder}/pending/{entry}", f"{self._folder}/done/{entry}")

    def _retire_once(self, move: tuple[str, str], new_files: set[str]) -> None:
        source_dir, archive_dir = move
        if not self._fs.exists(archive_dir):
            self._fs.move(source_dir, archive_dir)
            return
        # Object stores rename a directory file by file, so an interrupted rename can leave old files behind.
        for entry in self._fs.children(source_dir):
            if entry.path not in new_files:
                self._fs.move(entry.path, f"{self.new_shelf()}/{entry.name}")

    def _move_once(self, move: tuple[str, str]) -> None:
        source, target = move
        if not self._fs.exists(target):
            self._fs.move(source, target)

    @staticmethod
    def _entry(name: str) -> str:
        return f"change-{quote(name, safe='')}.json"
