"""Incremental aggregates: each micro-batch merges its counts into the affected summary rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from paystrata.functions.columns import nulls_last_key
from paystrata.functions.risk import (
    FRAUD_THRESHOLD,
    MIN_TRANSFER,
    fraud_tier,
    is_fraud_flagged,
)
from paystrata.functions.times import utc_date
from paystrata.layers.gold import (
    UPI_DAILY_GRAIN,
    finish_upi_daily,
    aggregate_upi_daily_counts,
)
from paystrata.layers.silver import (
    TRIMMED_ID,
    clean_transfers,
    transfer_tiebreakers,
    valid_transfers,
)
from paystrata.operators.merge import add_counts
from paystrata.schemas import (
    TRANSFER_RECORD,
    amount_as_text,
    fields_through,
    with_fields,
)
from paystrata.sources.lake import checkpoint_folder, open_table
from paystrata.sources.landing import stream_records
from paystrata.sources.messages import MessageSource
from paystrata.sources.tables import Table
from paystrata.streaming.arrivals import (
    DeduplicatedSwipes,
    first_arrivals,
    is_timely,
    with_new_key_markers,
)
from paystrata.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Batch,
    Trigger,
    run_batches,
)

_WINDOW_KEYS = ("window_start", "window_end", "country", "window_date")


def open_live_upi_daily_table(spark: SparkSession, gold_path: str) -> Table:
    return open_table(spark, f"{gold_path}/live_upi_daily", "batch_date")


def open_risk_windows_table(spark: SparkSession, gold_path: str) -> Table:
    return open_table(spark, f"{gold_path}/card_risk_windows", "window_date")


def open_skipped_swipes_table(spark: SparkSession, gold_path: str) -> Table:
    return open_table(spark, f"{gold_path}/card_risk_windows_skipped")


def _schema_with_batch_id(summary: DataFrame) -> StructType:
    return with_fields(summary.schema, _batch_id=LongType())


def maintain_upi_daily(
    spark: SparkSession,
    landing_path: str,
    gold_path: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    min_amount: float = MIN_TRANSFER,
    file_order: Column | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update the daily transfer summary as files land, deduplicating transfers.

    Within a batch, ``file_order`` sets file precedence (by default, modification time and name).
    """
    if file_order is None:
        file_order = F.struct("_landed_at", "_source_file")
    schema = amount_as_text(fields_through(TRANSFER_RECORD, "batch_date"))
    records = stream_records(spark, landing_path, schema, files_per_batch)
    valid_records = valid_transfers(records, min_amount)
    lineage_columns = ("_source_file", "_landed_at")
    sort_key = nulls_last_key(
        file_order, *transfer_tiebreakers(valid_records.drop(*lineage_columns))
    )
    table = open_live_upi_daily_table(spark, gold_path)
    table.create(
        _schema_with_batch_id(
            finish_upi_daily(aggregate_upi_daily_counts(clean_transfers(valid_records)))
        )
    )

    def write_batch(batch: Batch) -> None:
        counts = aggregate_upi_daily_counts(clean_transfers(first_arrivals(batch.rows)))
        add_counts(
            table,
            counts,
            UPI_DAILY_GRAIN,
            batch.id,
            finish_upi_daily,
            replayed=batch.replayed,
        )

    checkpoint = checkpoint_folder(gold_path, "live_upi_daily")
    return run_batches(
        with_new_key_markers(valid_records, TRIMMED_ID, sort_key),
        write_batch,
        checkpoint,
        trigger,
    )


def aggregate_risk_windows(
    swipes: DataFrame, window_duration: str, slide_duration: str, threshold: float
) -> DataFrame:
    """Aggregate risk counts for on-time swipes by sliding event-time window and country."""
    windows = swipes.filter(is_timely()).groupBy(
        F.window("event_time", window_duration, slide_duration), "country"
    )
    counts = windows.agg(
        F.count("*").alias("txn_count"),
        F.count_if("declined").alias("declined_count"),
        F.count_if(is_fraud_flagged("fraud_score", "declined", threshold)).alias(
            "flagged_count"
        ),
        F.count_if(fraud_tier("fraud_score", threshold) == "HIGH").alias(
            "high_risk_count"
        ),
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *counts.columns[1:],
        utc_date(F.col("window.start")).alias("window_date"),
    )


def maintain_risk_windows(
    spark: SparkSession,
    source: MessageSource | None,
    gold_path: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    threshold: float = FRAUD_THRESHOLD,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Incrementally update card risk counts per window and country, including open windows.

    A second table records how many swipes each batch skipped for not being on time or having no
    event time. Pass ``source`` to only one of the streaming card jobs under ``gold_path``.
    """
    deduplicated = DeduplicatedSwipes(spark, gold_path)
    deduplicated.follow(source, trigger)
    swipes = deduplicated.relay.stream()
    windows_table = open_risk_windows_table(spark, gold_path)
    skipped_table = open_skipped_swipes_table(spark, gold_path)
    windows_table.create(
        _schema_with_batch_id(
            aggregate_risk_windows(swipes, window_duration, slide_duration, threshold)
        )
    )

    def write_batch(batch: Batch) -> None:
        counts = aggregate_risk_windows(
            batch.rows, window_duration, slide_duration, threshold
        )
        add_counts(
            windows_table, counts, _WINDOW_KEYS, batch.id, replayed=batch.replayed
        )
        skipped_counts = batch.rows.agg(
            F.lit(batch.id).cast("long").alias("batch_id"),
            F.count_if(~is_timely()).alias("untimely_count"),
            F.count_if(F.isnull("event_time")).alias("undated_count"),
        )
        batch.append(skipped_table, skipped_counts, ["batch_id"])

    checkpoint = checkpoint_folder(gold_path, "card_risk_windows")
    return run_batches(swipes, write_batch, checkpoint, trigger)
