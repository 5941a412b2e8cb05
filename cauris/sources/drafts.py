"""Atomic directory writes through staging, and cleanup of the directories they replace.

Only output from the current run is ever deleted. Output from earlier runs is archived intact
under `_retired`, which readers ignore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from cauris.sources.folders import Folder

RETIRED_DIR = "_retired"

_RUN_MARKER_PREFIX = "_RUN-"
_MADE_IN_THIS_RUN = _RUN_MARKER_PREFIX + uuid.uuid4().hex


class StagedDirectory(Folder):
    """A directory whose subdirectories are staged at a hidden path and published by one rename."""

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a unique staging directory name. It is deleted on exit unless published."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._at(staging_dir), True)

    def publish(
        self, staging_dir: str, target_dir: str, replacing: bool = False
    ) -> None:
        """Rename a staging directory to its target. Only published directories can be replaced."""
        self.write_text(f"{staging_dir}/{_MADE_IN_THIS_RUN}", "")
        if replacing and any(
            entry.startswith(_RUN_MARKER_PREFIX) for entry in self.names(target_dir)
        ):
            self.retire(target_dir)
        self.rename(staging_dir, target_dir)

    def retire(self, published_dir: str, subdir: str = "") -> None:
        """Delete or archive a published directory, or one of its subdirectories."""
        stale_path = f"{published_dir}/{subdir}".rstrip("/")
        if self.has(f"{published_dir}/{_MADE_IN_THIS_RUN}") and self._holds_only_output(
            stale_path
        ):
            self._files.delete(self._at(stale_path), True)
        else:
            self.rename(stale_path, f"{RETIRED_DIR}/{uuid.uuid4().hex}")

    def _holds_only_output(self, relative_path: str) -> bool:
        """Return whether the directory contains only Spark output and this library's metadata."""
        return all(
            (
                self._holds_only_output(f"{relative_path}/{name}")
                if name.startswith("period=")
                else name.startswith("part-")
                or name in ("_SUCCESS", "_STATE", _MADE_IN_THIS_RUN)
            )
            for name in self.names(relative_path)
        )
