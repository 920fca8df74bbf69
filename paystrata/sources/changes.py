"""Change tracking for a table's date partitions, so downstream jobs can read incrementally."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from paystrata.sources.filesystem import StoragePath

# Date partitions of a table; ``None`` instead of a list means all partitions.
Days = list[str | None] | None


@dataclass(frozen=True)
class ChangedDays:
    """Track changed partitions in a sidecar metadata file.

    Each write first marks the file as open, so interrupted writes can be detected.
    """

    note: StoragePath

    @contextmanager
    def recording(self, *, everything: bool = False) -> Iterator[list[str | None]]:
        """Track a write. The caller appends the partitions it changes to the yielded list."""
        state = self.note.read_json() or {"version": 0, "open": True}
        version = max(state["version"] + 1, time.time_ns() // 1000)
        if everything or state["open"]:
            state = {"all": version, "days": []}
        self.note.write_json(state | {"version": version, "open": True})
        changed_days: list[str | None] = []
        yield changed_days
        day_versions = dict(state["days"]) | dict.fromkeys(changed_days, version)
        self.note.write_json(
            state
            | {"version": version, "open": False, "days": list(day_versions.items())}
        )

    def since(self, version: int | None) -> tuple[Days, int | None]:
        """Return the partitions changed after ``version``, and the version for the next call."""
        state = self.note.read_json()
        if not state or state["open"]:
            return None, version
        if version is None or state["all"] > version:
            return None, state["version"]
        return [
            day for day, day_version in state["days"] if day_version > version
        ], state["version"]

    @contextmanager
    def unseen_by(self, checkpoint: StoragePath) -> Iterator[Days]:
        """Yield the partitions changed since ``checkpoint``, advancing it only on success."""
        changed_days, version = self.since(checkpoint.read_json())
        yield changed_days
        checkpoint.write_json(version)
