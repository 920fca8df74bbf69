"""Streaming ingestion into bronze and silver. Rows are never dropped for arriving late."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paystrata.functions.risk import FRAUD_THRESHOLD
from paystrata.layers.bronze import (
    ARRIVAL_ORDER,
    INGESTED_AT,
    build_bronze_transfers,
    decode_swipes,
    run_timestamp,
    merge_stored_schema,
)
from paystrata.layers.dead_letters import split_dead_letters, classify_messages
from paystrata.operators.merge import append_missing_keyless
from paystrata.schemas import SWIPE_PAYLOAD, TRANSFER_RECORD, amount_as_text
from paystrata.sources.discovery import parse_declared_records, parse_inferred_records
from paystrata.sources.erased import ErasedCards
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import (
    checkpoint_folder,
    dead_letter_table,
    swipes_table,
    transfers_table,
)
from paystrata.sources.landing import stream_documents
from paystrata.sources.messages import MessageSource
from paystrata.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Batch,
    StreamRun,
    Trigger,
    run_batches,
)
from paystrata.streaming.silver import StreamingSilverWriter

log = logging.getLogger(__name__)


def ingest_swipes(
    spark: SparkSession,
    source: MessageSource,
    bronze: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    schema: StructType = SWIPE_PAYLOAD,
    report: Callable[[Batch, int], object] = lambda batch, row_count: None,
) -> StreamingQuery:
    """Append every card message to bronze.

    Restarting with a wider ``schema`` evolves the table, and later runs keep populating the new
    columns. ``report`` is called with each batch and the number of messages written.
    """
    table = swipes_table(spark, bronze)
    swipes_df = decode_swipes(
        source.stream(spark), merge_stored_schema(schema, table.schema())
    )
    table.widen(swipes_df.schema)

    def write_batch(batch: Batch) -> int:
        row_count = batch.append(
            table, ErasedCards(spark, bronze).blank(batch.rows), ARRIVAL_ORDER
        )
        report(batch, row_count)
        return row_count

    return run_batches(
        swipes_df, write_batch, checkpoint_folder(bronze, "cc_stream"), trigger
    )


def ingest_swipes_with_dead_letters(
    spark: SparkSession,
    source: MessageSource,
    bronze: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    schema: StructType = SWIPE_PAYLOAD,
) -> StreamingQuery:
    """Like ``ingest_swipes``, but route invalid messages and their bytes to a dead-letter table.

    Both functions share a checkpoint, so a lake can switch from one to the other between runs.
    """
    tables = swipes_table(spark, bronze), dead_letter_table(spark, bronze)
    classified_df = classify_messages(
        source.stream(spark), merge_stored_schema(schema, tables[0].schema())
    )
    for table, split_df in zip(tables, split_dead_letters(classified_df)):
        table.widen(split_df.schema)

    def write_batch(batch: Batch) -> None:
        batch_df = batch.rows.persist()
        try:
            for table, split_df in zip(tables, split_dead_letters(batch_df)):
                batch.append(
                    table, ErasedCards(spark, bronze).blank(split_df), ARRIVAL_ORDER
                )
        finally:
            batch_df.unpersist()

    return run_batches(
        classified_df, write_batch, checkpoint_folder(bronze, "cc_stream"), trigger
    )


def ingest_new_transfer_files(
    spark: SparkSession,
    landing: str,
    bronze: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    *,
    widen: bool = False,
) -> StreamRun:
    """Append each landed file to bronze once. Use ``count_loaded_records`` for the run's total.

    Writes the same rows as ``plans.ingest.ingest_transfers``. Without a ``schema``, all fields are
    inferred from each batch's files. A batch with a new field is not written until a run enables
    schema evolution with ``widen``.
    """
    table = transfers_table(spark, bronze)
    documents_df = stream_documents(spark, landing, files_per_batch)
    base_schema = schema or amount_as_text(TRANSFER_RECORD)
    base_df = build_bronze_transfers(
        parse_declared_records(documents_df, base_schema), table.schema() or base_schema
    )
    table.widen(base_df.schema)

    def write_batch(batch: Batch) -> int:
        is_initial_load = not StoragePath(spark, table.path).holds_data()
        if schema is None:
            records_df = parse_inferred_records(
                batch.rows, None if is_initial_load else table.schema()
            )
        else:
            records_df = parse_declared_records(batch.rows, schema)
        batch_time_row = batch.rows.select(F.unix_micros(INGESTED_AT)).first()
        ingested_at = (
            F.timestamp_micros(F.lit(batch_time_row[0])) if batch_time_row else None
        )
        transfers_df = build_bronze_transfers(records_df, table.schema(), ingested_at)
        if widen or is_initial_load:
            table.widen(transfers_df.schema)
        if batch.replayed:
            row_count = append_missing_keyless(table, transfers_df, INGESTED_AT)
        else:
            row_count = table.append(transfers_df, (batch.stream_id, batch.id))
        log.info("loaded %d transfer records into %s", row_count, table.path)
        return row_count

    # Evaluated in the stream, this is the batch timestamp, which stays the same on replay.
    timestamped_df = documents_df.withColumn(INGESTED_AT, run_timestamp(None))
    return run_batches(
        timestamped_df, write_batch, checkpoint_folder(bronze, "upi_files"), trigger
    )


def count_loaded_records(run: StreamRun) -> int:
    """Return the number of records written across all batches of a run."""
    return run.stored


def refine_swipes_stream(
    spark: SparkSession,
    source: MessageSource,
    silver: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    threshold: float = FRAUD_THRESHOLD,
) -> StreamingQuery:
    """Insert new swipes into silver directly from the message source.

    Redeliveries are deduplicated however late they arrive, including against swipes loaded by the
    batch job. Replaying a batch is idempotent.
    """
    table = swipes_table(spark, silver)
    checkpoint = checkpoint_folder(silver, "live_swipes")
    writer = StreamingSilverWriter(
        table, ErasedCards(spark, silver), checkpoint, threshold
    )
    return writer.start(decode_swipes(source.stream(spark)), trigger)
