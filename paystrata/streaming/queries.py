"""The streaming jobs, rehearsed on an extract.

Each function plays the extract's archived feed into a scratch lake, most of them stopping and
restarting the job along the way, and returns what the lake then holds.
"""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paystrata.extracts import Extract
from paystrata.layers.bronze import INGESTED_AT, MESSAGE_KEY
from paystrata.models.queries import HOLDOUT_START
from paystrata.schemas import SWIPE_PAYLOAD, TRANSFER_RECORD, with_fields
from paystrata.sources import replay
from paystrata.sources.lake import dead_letter_table, swipes_table, transfers_table
from paystrata.sources.replay import MIDWEEK, Rehearsal, split_at
from paystrata.streaming import ingest, summaries
from paystrata.streaming.declines import DeclineRecoveries, DeclineStreaks
from paystrata.streaming.monitor import Monitor
from paystrata.streaming.runner import DRAIN_TRIGGER, Batch
from paystrata.streaming.screening import SwipeScreeningPipeline
from paystrata.streaming.sessions import CardSessions


def bronze_card_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after draining the topic: one row per message.

    Late, repeated and broken messages are all kept. What cannot be decoded is null.
    """
    lake = Rehearsal(spark)
    ingest.ingest_swipes(
        spark, Extract(spark, data_dir).topic(), lake.bronze, DRAIN_TRIGGER
    )
    return swipes_table(spark, lake.bronze).read()


def bronze_card_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Bronze after three runs on one checkpoint, of which the second finds nothing new.

    Each message is stored once, and ``ingested_in_run`` tells by which run.
    """
    lake = Rehearsal(spark)
    early, late = split_at(
        Extract(spark, data_dir).table("card_messages"), "timestamp", stop_at
    )
    for arrived in (early, None, late):
        if arrived is not None:
            lake.publish(arrived)
        ingest.ingest_swipes(spark, lake.topic, lake.bronze, DRAIN_TRIGGER)
        lake.end_run()
    columns = ("event_id", "event_time", "event_date", "amount", "kafka_timestamp")
    bronze = swipes_table(spark, lake.bronze).read()
    return bronze.select(
        *MESSAGE_KEY, *columns, lake.run_of(INGESTED_AT).alias("ingested_in_run")
    )


class _RehearsedStop(Exception):
    """Ends a run between a batch's write and its checkpoint."""


def bronze_card_catchup(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Bronze after a backlog is worked off in batches of bounded size, with a stop in the middle.

    A batch takes at most ``max_messages``, by default a sixth of the backlog. The second is stopped
    after its rows are stored, and adds none when it is replayed. Each row has its ``batch_number``.
    """
    lake = Rehearsal(spark)
    messages = Extract(spark, data_dir).table("card_messages")
    limit = max_messages or math.ceil(messages.count() / 6) or 1
    per_file = max(limit // spark.sparkContext.defaultParallelism, 1)
    backlog = replay.publish_backlog(messages, lake.topic.path, per_file).limited(limit)

    def stop_in_the_second(batch: Batch, stored: int) -> None:
        if batch.id == 1:
            raise _RehearsedStop

    try:
        ingest.ingest_swipes(
            spark, backlog, lake.bronze, DRAIN_TRIGGER, report=stop_in_the_second
        )
    except StreamingQueryException as error:
        if _RehearsedStop.__name__ not in str(error):
            raise
    ingest.ingest_swipes(spark, backlog, lake.bronze, DRAIN_TRIGGER)

    bronze = swipes_table(spark, lake.bronze).read()
    began = F.unix_micros(INGESTED_AT)
    batches = F.lit(sorted(bronze.agg(F.collect_set(began)).first()[0])).cast(
        "array<long>"
    )
    number = F.array_position(batches, began).cast("int").alias("batch_number")
    shown = ("event_id", "event_date", "amount", "kafka_timestamp")
    return bronze.select(*MESSAGE_KEY, *shown, number)


def bronze_card_schema_widening(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Bronze after a restart that adds ``wallet_provider``, which older rows read as null.

    No stored file is rewritten, and the checkpoint stays the same.
    """
    lake = Rehearsal(spark)
    runs = split_at(
        Extract(spark, data_dir).table("card_messages"), "timestamp", stop_at
    )
    schemas = SWIPE_PAYLOAD, with_fields(SWIPE_PAYLOAD, wallet_provider=StringType())
    for arrived, schema in zip(runs, schemas):
        lake.publish(arrived)
        ingest.ingest_swipes(spark, lake.topic, lake.bronze, DRAIN_TRIGGER, schema)
    bronze = swipes_table(spark, lake.bronze).read()
    return bronze.select(
        *MESSAGE_KEY, "event_id", "event_date", "amount", "wallet_provider"
    )


def card_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that the ingest set aside, with their bytes and the reason.

    The reason is ``empty``, ``malformed`` or ``missing_key``. All other messages are in bronze.
    """
    lake = Rehearsal(spark)
    topic = Extract(spark, data_dir).topic()
    ingest.ingest_swipes_with_dead_letters(spark, topic, lake.bronze, DRAIN_TRIGGER)
    return dead_letter_table(spark, lake.bronze).read().drop("arrival_date")


def bronze_upi_new_files(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Bronze after three runs over a growing folder, each loading only the files new to it.

    Records that the files themselves repeat all stay. ``ingested_in_run`` tells which run took
    each.
    """
    lake = Rehearsal(spark)
    early, late = split_at(
        Extract(spark, data_dir).table("upi_files"), "landed_at", stop_at
    )
    for arrived in (early, None, late):
        if arrived is not None:
            lake.land(arrived)
        ingest.ingest_new_transfer_files(
            spark, lake.landing, lake.bronze, DRAIN_TRIGGER, TRANSFER_RECORD
        )
        lake.end_run()
    bronze = transfers_table(spark, lake.bronze).read()
    return bronze.select(
        "txn_id",
        "amount",
        "status",
        "timestamp",
        "batch_date",
        replay.archived_name("_source_file").alias("_source_file"),
        lake.run_of(INGESTED_AT).alias("ingested_in_run"),
    )


def stream_gold_upi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily transfer summary, built up as the files land.

    A transfer counts once, as the first file with a valid record of it has it, however late that
    is.
    """
    lake = Rehearsal(spark)
    order = replay.landing_order("_source_file")
    for wave in replay.split_into_time_batches(
        Extract(spark, data_dir).table("upi_files"), "landed_at"
    ):
        lake.land(wave)
        summaries.maintain_upi_daily(
            spark, lake.landing, lake.gold, DRAIN_TRIGGER, file_order=order
        )
    return (
        summaries.open_live_upi_daily_table(spark, lake.gold).read().drop("_batch_id")
    )


def stream_silver_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver swipes, kept current straight from the messages.

    One row per event id, as the batch job would give, but without waiting for a refresh.
    """
    lake = Rehearsal(spark)
    for wave in replay.split_into_time_batches(
        Extract(spark, data_dir).table("card_messages"), "timestamp"
    ):
        lake.publish(wave)
        ingest.refine_swipes_stream(spark, lake.topic, lake.silver, DRAIN_TRIGGER)
    silver = swipes_table(spark, lake.silver).read()
    return silver.select(
        "event_id",
        "event_time",
        "event_date",
        "card_token",
        "card_type",
        "pos_entry_mode",
        "merchant_id",
        "currency",
        "amount_usd",
        "is_fraud_flagged",
        "fraud_tier",
        "txn_status",
    )


def stream_card_risk_windows(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Hourly card risk figures per country, moving on every 15 minutes.

    Only first deliveries dated within an hour of their arrival count, each in four windows. Windows
    that are still open are included.
    """
    lake = Rehearsal(spark)
    for arrived in split_at(
        Extract(spark, data_dir).table("card_messages"), "timestamp", stop_at
    ):
        lake.publish(arrived)
        summaries.maintain_risk_windows(spark, lake.topic, lake.gold, DRAIN_TRIGGER)
    return (
        summaries.open_risk_windows_table(spark, lake.gold)
        .read()
        .drop("window_date", "_batch_id")
    )


def _run_monitor(
    kind: type[Monitor], spark: SparkSession, data_dir: str, stop_at: str
) -> DataFrame:
    lake = Rehearsal(spark)
    monitor = kind(spark, lake.gold)
    for arrived in split_at(
        Extract(spark, data_dir).table("card_messages"), "timestamp", stop_at
    ):
        lake.publish(arrived)
        monitor.start(lake.topic, DRAIN_TRIGGER)
    return monitor.results()


def stream_card_sessions(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Each card's bursts of swipes, those still open at the end included.

    A pause of over 30 minutes between timely swipes ends a burst.
    """
    return _run_monitor(CardSessions, spark, data_dir, stop_at)


def stream_decline_streaks(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """One alert for each card that is declined three times in a row.

    Such a streak suggests that someone is trying out a stolen card. Swipes count in order of
    arrival, and a card can alert again only after an approval.
    """
    return _run_monitor(DeclineStreaks, spark, data_dir, stop_at)


def stream_decline_recoveries(
    spark: SparkSession, data_dir: str, stop_at: str = MIDWEEK
) -> DataFrame:
    """Declines with the approvals that followed at the same merchant, or with none.

    One row per timely decline and approval at most ten minutes after it. A decline without any is a
    lost sale.
    """
    return _run_monitor(DeclineRecoveries, spark, data_dir, stop_at)


def stream_card_screening(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_START,
    stop_at: str = "2024-03-28",
) -> DataFrame:
    """Each swipe from ``cutoff`` on, with a fraud probability and what was known of its card.

    That is how many of the card's swipes had arrived, and whether one was reported as fraud. The
    model learns from what came before the cut-off, and the job is restarted at ``stop_at``.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    swipes = extract.table("cc_swipes")
    disputes = extract.table("card_disputes")
    screening = SwipeScreeningPipeline(spark, lake.gold, cutoff)
    screening.train(swipes, disputes)
    for run in range(2):
        streams = []
        for arrived_at, rows in (("kafka_timestamp", swipes), ("opened_at", disputes)):
            folder = f"{lake.root}/by_{arrived_at}"
            split_at(rows, arrived_at, stop_at)[run].write.mode("append").parquet(
                folder
            )
            streams.append(spark.readStream.schema(rows.schema).parquet(folder))
        screening.start(*streams, DRAIN_TRIGGER)
    return screening.table.read().drop("day")
