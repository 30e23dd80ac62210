"""Versioned folders with atomic commits, so a failed or interrupted job never corrupts existing data.

A transaction writes its files once, to new folders, then commits a numbered manifest listing all current folders.
Readers use the latest complete manifest. Committed files are never overwritten or deleted, so running queries keep a
consistent snapshot. ``superseded`` lists the folders that a retention job may delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stintworks.sources.filesystem import Location, OwnedFolder

# Prefix of a transaction's folder names: the version number, plus a random ID to distinguish it from failed attempts.
VERSION_NAME_PATTERN = r"v\d{6,}-[0-9a-f]{8}"

_MANIFESTS_DIR = "_manifests"
_JOB_OUTPUT_GLOB = (
    "{_manifests,v[0-9]*-*,*/v[0-9]*-*,_findings,_SUCCESS,_temporary,part-*}"
)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with a history of manifests."""

    spark: SparkSession
    path: str

    def current(self) -> dict | None:
        """Return the latest manifest, or None if nothing has been committed."""
        return next(self._history(self._last_number()), None)

    def superseded(self) -> list[str]:
        """List existing folders that are referenced by older manifests but not by the latest one."""
        current_folders, *older_folder_sets = [
            set(manifest["folders"]) for manifest in self._history(self._last_number())
        ] or [set()]
        paths = (
            f"{self.path}/{folder}"
            for folder in sorted(set().union(*older_folder_sets) - current_folders)
        )
        return [path for path in paths if Location(self.spark, path).exists()]

    @contextmanager
    def change(self) -> Iterator[PendingCommit]:
        """Begin a transaction. Its new folders are deleted if the block exits without committing."""
        last_number = self._last_number()
        pending_commit = PendingCommit(
            self, last_number + 1, next(self._history(last_number), None)
        )
        try:
            yield pending_commit
        finally:
            if (self._manifest(pending_commit.number) or {}).get(
                "version"
            ) != pending_commit.version:
                pending_commit.discard()

    def require_own(self) -> None:
        """Raise ``FileExistsError`` if the folder has data but no job output markers, e.g. due to a mistyped path."""
        location = Location(self.spark, self.path)
        markers = Location(self.spark, f"{self.path}/{_JOB_OUTPUT_GLOB}")
        if (
            location.exists()
            and not markers.has_matches()
            and location.size_bytes() > 0
        ):
            raise FileExistsError(
                f"{self.path} is not the output of an earlier run, and will not be replaced"
            )

    def manifest_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/{_MANIFESTS_DIR}/{number:09d}")

    def _last_number(self) -> int:
        return int(
            Location(self.spark, f"{self.path}/{_MANIFESTS_DIR}/[0-9]*").last_match()
            or 0
        )

    def _history(self, last_number: int) -> Iterator[dict]:
        return filter(None, map(self._manifest, range(last_number, 0, -1)))

    def _manifest(self, number: int) -> dict | None:
        try:
            return json.loads(self.manifest_file(number).read_text() or "null")
        except json.JSONDecodeError:
            # An interrupted writer left a partial manifest, so treat this version as uncommitted.
            return None


class PendingCommit:
    """Staged folders that are invisible to readers until committed. ``base`` is the parent manifest."""

    def __init__(self, target: VersionedFolder, number: int, base: dict | None):
        self.number, self.base = number, base
        self.version = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        self._target = target
        self._made: list[OwnedFolder] = []

    def new_folder(
        self, relative_path: str, moved_from: str | None = None
    ) -> OwnedFolder:
        folder = OwnedFolder(
            self._target.spark, f"{self._target.path}/{relative_path}", moved_from
        )
        self._made.append(folder)
        return folder

    def commit(self, folders: Iterable[str], **content: object) -> None:
        """Commit existing and new ``folders`` as the current version. Raises ``FileExistsError`` on write conflict."""
        manifest = {"version": self.version, "folders": sorted(folders), **content}
        self._target.manifest_file(self.number).write_new_text(json.dumps(manifest))

    def discard(self) -> None:
        for folder in self._made:
            folder.remove()
