"""Run streaming queries that write their micro-batches to lake tables."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.merge import append_missing
from paystrata.operators.skew import shuffle_partitions
from paystrata.session import overriding, preferring
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.scratch import scratch_scope
from paystrata.sources.tables import Table

log = logging.getLogger(__name__)

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Trigger:
    """Run a micro-batch every ``interval`` or, with ``drain``, process the backlog and stop."""

    interval: str = "30 seconds"
    drain: bool = False


PROCESSING_TIME_TRIGGER = Trigger()
DRAIN_TRIGGER = Trigger(drain=True)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. If ``replayed``, an earlier attempt may have written some or all of it."""

    rows: DataFrame
    id: int
    replayed: bool
    stream_id: str

    def append(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
        """Idempotently append rows with unique keys. The table is only scanned on a replay."""
        if self.replayed:
            row_count = append_missing(table, rows, keys)
        else:
            row_count = table.append(rows, (self.stream_id, self.id))
        log.info("batch %d added %d rows to %s", self.id, row_count, table.path)
        return row_count


class StreamRun(StreamingQuery):
    """A streaming query that reports the number of rows written since it started as ``stored``."""

    def __init__(self, query: StreamingQuery, metrics: Counter):
        super().__init__(query._jsq)
        self._tally = metrics

    @property
    def stored(self) -> int:
        return self._tally["rows"]


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[Batch], int | None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamRun:
    """Start a ``foreachBatch`` query. With a drain trigger, block until it terminates.

    ``write_batch`` may return the number of rows it wrote.
    """
    spark, metrics = stream.sparkSession, Counter()
    last_started_path = StoragePath(spark, f"{checkpoint}/last_begun.json")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        replayed = last_started_path.read_json() == batch_id
        last_started_path.write_json(batch_id)
        stream_id = StoragePath(spark, f"{checkpoint}/metadata").read_json()["id"]
        # Stateful queries disable adaptive query execution, but plans within the batch need it.
        aqe_conf = {_AQE_ENABLED_SETTING: spark.conf.get(_AQE_ENABLED_SETTING)}
        with overriding(rows.sparkSession, aqe_conf), scratch_scope():
            metrics["rows"] += (
                write_batch(Batch(rows, batch_id, replayed, stream_id)) or 0
            )

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint)
    trigger_options = (
        {"availableNow": True}
        if trigger.drain
        else {"processingTime": trigger.interval}
    )
    # Limit file listing parallelism; by default, Spark runs one task per file in the batch.
    with preferring(
        spark, {_LISTING_PARALLELISM_SETTING: str(shuffle_partitions(spark))}
    ):
        # A query copies the session config on start. Lock so a concurrent start cannot revert it.
        with _stream_start_lock, preferring(spark, _get_stream_settings(spark)):
            query = writer.trigger(**trigger_options).start()
        if trigger.drain:
            query.awaitTermination()
    return StreamRun(query, metrics)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    settings = {
        # Some streams keep every key in state, which would exhaust the heap with the default store.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count only feeds a metric and costs a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if sc.master.startswith("local"):
        # State is never coalesced, so by default one machine would commit 200 stores per batch.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return settings
