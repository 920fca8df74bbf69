"""Streaming sources of card swipe messages, all with the ``schemas.MESSAGE_ENVELOPE`` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from paystrata.schemas import MESSAGE_ENVELOPE

DEFAULT_TOPIC = "credit-card-swipes"


class MessageSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def limited(self, max_messages: int) -> "MessageSource":
        """Return a copy capped at ``max_messages`` per micro-batch, even while draining."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    The first run starts from the latest offsets, and later runs resume from the checkpoint.
    Offsets that expired between runs are skipped; ``quality.feeds.offset_gaps`` reports them.
    """

    servers: str
    topic: str = DEFAULT_TOPIC
    overrides: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **self.overrides,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        # Without minPartitions, parallelism is limited to one task per topic partition.
        defaults = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
        return (
            spark.readStream.format("kafka").options(**defaults | self.options()).load()
        )

    def limited(self, max_messages: int) -> "KafkaTopic":
        return replace(
            self,
            overrides={**self.overrides, "maxOffsetsPerTrigger": str(max_messages)},
        )


@dataclass(frozen=True)
class MessageFolder:
    """A folder or glob of Parquet message files, such as a topic archive.

    Files are read whole, oldest first. ``messages_per_file`` is the maximum count in any one file.
    """

    path: str
    files_per_batch: int | None = None
    messages_per_file: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_ENVELOPE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def limited(self, max_messages: int) -> "MessageFolder":
        if not 0 < (self.messages_per_file or 0) <= max_messages:
            raise ValueError(
                f"files must be known to hold no more than {max_messages} messages"
            )
        return replace(self, files_per_batch=max_messages // self.messages_per_file)
