"""Base class that provides the swipe source and result sink for streaming card monitors."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.risk import FRAUD_THRESHOLD
from paystrata.functions.times import utc_date
from paystrata.sources.lake import checkpoint_folder, open_table
from paystrata.sources.messages import MessageSource
from paystrata.sources.scratch import materialize_with_count
from paystrata.sources.tables import Table
from paystrata.streaming.arrivals import DeduplicatedSwipes
from paystrata.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Batch,
    Trigger,
    run_batches,
)


@dataclass(frozen=True)
class Monitor(ABC):
    """Append finalized results to table ``name`` under ``root``; pending ones stay in state."""

    spark: SparkSession
    root: str
    threshold: float = FRAUD_THRESHOLD

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    dated_by: ClassVar[str]

    @abstractmethod
    def _watch(self, trigger: Trigger) -> StreamingQuery:
        """Start this monitor's streaming query over the deduplicated swipes."""

    @property
    def table(self) -> Table:
        return open_table(self.spark, f"{self.root}/{self.name}", "day")

    @property
    def swipes(self) -> DeduplicatedSwipes:
        return DeduplicatedSwipes(self.spark, self.root)

    def start(
        self, source: MessageSource | None, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        """Start the monitor. Pass ``source`` to only one streaming card job per root."""
        self.swipes.follow(source, trigger)
        return self._watch(trigger)

    def results(self) -> DataFrame:
        """Return finalized results, plus pending results evaluated as if the stream ended now."""
        return self.table.read().drop("day")

    def _store(
        self,
        stream_df: DataFrame,
        trigger: Trigger,
        postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        def prepare_output(df: DataFrame) -> DataFrame:
            return postprocess(df).withColumn("day", utc_date(self.dated_by))

        def write_batch(batch: Batch) -> None:
            batch_df, row_count = materialize_with_count(batch.rows)
            if row_count:
                batch.append(self.table, prepare_output(batch_df), self.keys)

        self.table.create(prepare_output(stream_df).schema)
        return run_batches(
            stream_df, write_batch, checkpoint_folder(self.root, self.name), trigger
        )
