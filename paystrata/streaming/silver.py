"""Stream swipe messages into the silver table without scanning it in every batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.layers.bronze import ARRIVAL_ORDER
from paystrata.layers.silver import finish_swipes, valid_swipes
from paystrata.operators.merge import insert_known_columns, unstored
from paystrata.sources.erased import ErasedCards
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.scratch import materialize_with_metrics
from paystrata.sources.tables import Table
from paystrata.streaming.arrivals import first_arrivals, keyed_deliveries
from paystrata.streaming.relay import BatchStagingArea
from paystrata.streaming.runner import Batch, Trigger, run_batches


@dataclass(frozen=True)
class StreamingSilverWriter:
    """Inserts new swipes, deduplicating against Spark's state store, which holds only keys.

    Keys written by other jobs are loaded into the same state as a numbered *seed*. The table itself
    is checked for duplicates only until that number appears in a batch, and when a batch is replayed.
    """

    table: Table
    erased: ErasedCards
    checkpoint: str
    threshold: float

    def start(self, bronze: DataFrame, trigger: Trigger) -> StreamingQuery:
        self.table.create(finish_swipes(bronze).schema)
        deliveries = keyed_deliveries(
            valid_swipes(bronze), "event_id", F.struct(*ARRIVAL_ORDER)
        )
        keys = self._seeds.stream().unionByName(
            deliveries.select("key"), allowMissingColumns=True
        )
        stream = deliveries.unionByName(keys.distinct(), allowMissingColumns=True)
        return run_batches(stream, self._write, self.checkpoint, trigger)

    @property
    def _seeds(self) -> BatchStagingArea:
        return BatchStagingArea(
            self.table.spark, f"{self.checkpoint}/seeds", "key string, seed long"
        )

    def _write(self, batch: Batch) -> int:
        rows, metrics = materialize_with_metrics(batch.rows, seed=F.max("seed"))
        new_swipes = finish_swipes(
            self.erased.blank(first_arrivals(rows)), self.threshold
        )
        seed_state_path = StoragePath(
            self.table.spark, f"{self.checkpoint}/seeded.json"
        )
        with self.table.sole_writer():
            version, pending_seed_id = seed_state_path.read_json() or (None, None)
            if self._send_seed(version, batch.id):
                pending_seed_id = batch.id
            if batch.replayed or pending_seed_id is not None:
                new_swipes = unstored(self.table, new_swipes, ["event_id"])
            inserted_count = insert_known_columns(self.table, new_swipes, ["event_id"])
            # A replay cannot republish its seed, so the next batch rechecks the same changes.
            if not batch.replayed:
                version = self.table.changes.since(version)[1]
            seed_state_path.write_json(
                [
                    version,
                    None if pending_seed_id == metrics["seed"] else pending_seed_id,
                ]
            )
        return inserted_count

    def _send_seed(self, version: int | None, seed_id: int) -> bool:
        """Publish the keys of partitions changed by other jobs. Return whether there were any."""
        changed_days, _ = self.table.changes.since(version)
        keys = self.table.read(changed_days).select(F.col("event_id").alias("key"))
        if changed_days == [] or keys.isEmpty():
            return False
        seed_marker = self.table.spark.range(
            seed_id, seed_id + 1, numPartitions=1
        ).toDF("seed")
        self._seeds.publish(
            keys.unionByName(seed_marker, allowMissingColumns=True), seed_id
        )
        return True
