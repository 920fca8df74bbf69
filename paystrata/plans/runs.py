"""Per-stage run state for a refresh, persisted alongside the lake's tables."""

import threading
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from paystrata.sources.filesystem import StoragePath


class RunRecord:
    """Stage attempts and outcomes for a lake's latest run, persisted on every change."""

    def __init__(self, spark: SparkSession, lake: str):
        self._file = StoragePath(spark, f"{lake}/_runs/latest.json")
        self._saving = threading.Lock()
        self._run = self._file.read_json()

    @property
    def started_at(self) -> datetime:
        return datetime.fromisoformat(self._run["started_at"])

    @property
    def is_complete(self) -> bool:
        """Whether the run finished with all checks passing. Downstream consumers can wait on this."""
        return bool(self._run) and self._run["outcome"] == "complete"

    def attempts(self, stage: str) -> int:
        return self._stage(stage)["attempts"]

    def has_succeeded(self, stage: str) -> bool:
        return self._stage(stage)["outcome"] == "succeeded"

    def begin_or_resume(self) -> None:
        if not self._run or self._run["outcome"]:
            self._run = {
                "started_at": datetime.now(UTC).isoformat(),
                "stages": {},
                "outcome": None,
            }
            self._file.write_json(self._run)

    def begin_stage(self, stage: str) -> None:
        self._save_stage(stage, self.attempts(stage) + 1, "running")

    def end_stage(self, stage: str, outcome: str) -> None:
        self._save_stage(stage, self.attempts(stage), outcome)

    def end(self, outcome: str) -> None:
        self._run["outcome"] = outcome
        self._file.write_json(self._run)

    def _stage(self, stage: str) -> dict:
        return self._run["stages"].get(stage, {"attempts": 0, "outcome": None})

    def _save_stage(self, stage: str, attempts: int, outcome: str) -> None:
        with self._saving:
            self._run["stages"][stage] = {"attempts": attempts, "outcome": outcome}
            self._file.write_json(self._run)
