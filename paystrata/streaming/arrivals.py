"""Streaming deduplication that keeps each payment's first delivery for summaries and alerts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paystrata.functions.columns import column
from paystrata.functions.risk import was_declined
from paystrata.functions.times import HOUR, MINUTE, micros_between
from paystrata.layers.bronze import ARRIVAL_ORDER, decode_swipes
from paystrata.layers.silver import clean_swipes, valid_swipes
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import checkpoint_folder
from paystrata.sources.messages import MessageSource
from paystrata.sources.scratch import materialize
from paystrata.streaming.relay import BatchStagingArea
from paystrata.streaming.runner import (
    DRAIN_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Batch,
    Trigger,
    run_batches,
)

# Maximum absolute difference between event time and broker timestamp for an on-time swipe.
MAX_ARRIVAL_DELAY = HOUR

# Maximum out-of-orderness of broker timestamps within one topic partition.
_BROKER_OUT_OF_ORDERNESS = 10 * MINUTE

LIVE_SWIPE_SCHEMA = """event_id string, event_time timestamp, card_token string, merchant_id string,
    mcc string, country string, pos_entry_mode string, amount_usd double, fraud_score double,
    declined boolean, kafka_timestamp timestamp, partition int, offset bigint"""


def with_new_key_markers(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """Return the keyed stream plus one marker row per key, in the batch where it first appears.

    The state store holds only keys. They never expire, but each batch looks up only its own, so its
    cost does not grow with history. Pass each batch to ``first_arrivals`` to deduplicate it.
    """
    keyed_df = keyed_deliveries(rows, key, order)
    return keyed_df.unionByName(
        keyed_df.select("key").distinct(), allowMissingColumns=True
    )


def keyed_deliveries(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """Project each row to its ``key``, its ``order`` within the key, and a ``row`` struct."""
    row_struct = F.struct(*map(column, rows.columns))
    return rows.select(
        F.col(key).alias("key"), order.alias("order"), row_struct.alias("row")
    )


def first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return the first row by ``order`` for each new key in a ``with_new_key_markers`` batch.

    ``dropDuplicates`` alone would keep an arbitrary row from the batch.
    """
    per_key_df = batch_df.groupBy("key").agg(
        F.min_by("row", "order").alias("row"),
        F.bool_or(F.isnull("row")).alias("is_new"),
    )
    return per_key_df.filter(F.col("is_new") & F.isnotnull("row")).select("row.*")


def live_swipes(bronze_df: DataFrame) -> DataFrame:
    """Return the valid bronze swipes, cleaned and projected to ``LIVE_SWIPE_SCHEMA``."""
    cleaned_df = clean_swipes(valid_swipes(bronze_df)).withColumn(
        "declined", was_declined()
    )
    return cleaned_df.select(StructType.fromDDL(LIVE_SWIPE_SCHEMA).names)


def is_timely() -> Column:
    """Check whether a swipe's event time is within ``MAX_ARRIVAL_DELAY`` of its arrival time."""
    return F.abs(micros_between("event_time", "kafka_timestamp")) <= MAX_ARRIVAL_DELAY


@dataclass(frozen=True)
class DeduplicatedSwipes:
    """The first valid delivery of each swipe, shared by all streaming card jobs under ``root``.

    The ``caught_up_to`` column holds the broker timestamp that the slowest topic partition had
    reached by the end of the row's batch.
    """

    spark: SparkSession
    root: str

    @property
    def relay(self) -> BatchStagingArea:
        schema_ddl = f"{LIVE_SWIPE_SCHEMA}, caught_up_to timestamp"
        return BatchStagingArea(self.spark, f"{self.root}/first_swipes", schema_ddl)

    def start(
        self, bronze_df: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        """Start a query that deduplicates a bronze stream and stages the new swipes."""
        checkpoint = checkpoint_folder(self.root, "first_swipes")
        progress_file = StoragePath(self.spark, f"{checkpoint}/partitions.json")

        def write_batch(batch: Batch) -> None:
            batch_df = materialize(batch.rows)
            partition_times = dict(progress_file.read_json() or [])
            by_partition = batch_df.filter(F.isnotnull("row")).groupBy("row.partition")
            partition_times.update(
                by_partition.agg(F.max(F.unix_micros("row.kafka_timestamp"))).collect()
            )
            min_partition_time = F.timestamp_micros(
                F.lit(min(partition_times.values(), default=0))
            )
            deduped_df = first_arrivals(batch_df).withColumn(
                "caught_up_to", min_partition_time
            )
            self.relay.publish(deduped_df, batch.id, even=True)
            progress_file.write_json(list(partition_times.items()))

        keyed_df = with_new_key_markers(
            live_swipes(bronze_df), "event_id", F.struct(*ARRIVAL_ORDER)
        )
        return run_batches(keyed_df, write_batch, checkpoint, trigger)

    def follow(self, source: MessageSource | None, trigger: Trigger) -> None:
        """Drain the source's backlog, then keep consuming it unless ``trigger`` only drains.

        Does nothing if ``source`` is ``None``, in which case another job consumes it.
        """
        if source is not None:
            for run_trigger in dict.fromkeys(
                [DRAIN_TRIGGER, DRAIN_TRIGGER if trigger.drain else trigger]
            ):
                self.start(decode_swipes(source.stream(self.spark)), run_trigger)

    def timely_stream(self) -> DataFrame:
        """Stream the on-time swipes with a watermark that never drops any of them as late.

        Spark uses the minimum watermark in a plan. The event-time watermark follows the fastest
        partition, so a second branch that emits no rows adds one for the slowest partition.
        A partition can then lag by any amount, and results are delayed until it catches up.
        """
        swipes_df = self.relay.stream()
        on_time_df = swipes_df.filter(is_timely()).withWatermark(
            "event_time", "0 seconds"
        )
        watermark_df = swipes_df.withColumn("event_time", F.col("caught_up_to"))
        watermark_df = watermark_df.withWatermark(
            "event_time", f"{MAX_ARRIVAL_DELAY + _BROKER_OUT_OF_ORDERNESS} microseconds"
        )
        return on_time_df.union(
            watermark_df.filter(F.col("event_time") > F.col("caught_up_to"))
        )
