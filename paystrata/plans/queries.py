"""Queries that replay the lake's batch jobs on an extract.

Each function runs a job, or a sequence of runs, against a sandbox lake and returns the
resulting data.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.extracts import Extract
from paystrata.functions.money import parse_amount
from paystrata.functions.times import is_before, micros_between
from paystrata.layers import gold
from paystrata.layers.bronze import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    MESSAGE_KEY,
    build_bronze_transfers,
    decode_swipes,
)
from paystrata.layers.silver import refine_swipes
from paystrata.operators.skew import join_lookup
from paystrata.plans import (
    compaction,
    erasure,
    ingest,
    refine,
    retention,
    rollback,
    star,
)
from paystrata.plans.refresh import Refresh, table_sizes
from paystrata.reports.disputes import fraud_reports
from paystrata.schemas import PERSONAL_COLUMNS, TRANSFER_RECORD, amount_as_text
from paystrata.sources.lake import gold_table, swipes_table, transfers_table
from paystrata.sources.landing import parse_records
from paystrata.sources.replay import (
    MIDWEEK,
    Rehearsal,
    archived_name,
    split_at,
    split_into_time_batches,
)
from paystrata.sources.scratch import materialize
from paystrata.streaming.ingest import ingest_swipes, ingest_swipes_with_dead_letters
from paystrata.streaming.runner import DRAIN_TRIGGER

_SHORT_WAIT = timedelta(seconds=1)
_SAMPLE_SALT = "sample-salt"


def bronze_upi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's known fields from bronze after one load of the landing folder.

    One row per record, with nothing filtered or cleaned, and one row of nulls per unreadable file.
    The stored table also includes any additional fields found in the files.
    """
    lake = Rehearsal(spark)
    lake.land(Extract(spark, data_dir).table("upi_files"))
    ingest.ingest_transfers(spark, lake.landing, lake.bronze)
    bronze = transfers_table(spark, lake.bronze).read()
    return bronze.select(*TRANSFER_RECORD.names, *LINEAGE_COLUMNS).withColumns(
        {
            "amount": parse_amount("amount"),
            "_source_file": archived_name("_source_file"),
        }
    )


def bronze_upi_rerun(
    spark: SparkSession, data_dir: str, split_time: str = MIDWEEK
) -> DataFrame:
    """Return daily row counts after each of two loads of a growing landing folder.

    The first load reads the files that landed before ``split_time`` and the second reads all of
    them, so early files are duplicated in bronze but not in silver.
    """
    lake = Rehearsal(spark)
    for batch in split_at(
        Extract(spark, data_dir).table("upi_files"), "landed_at", split_time
    ):
        lake.land(batch)
        ingest.ingest_transfers(spark, lake.landing, lake.bronze, TRANSFER_RECORD)
        refine.refine_transfer_table(spark, lake.bronze, lake.silver)
        lake.end_run()

    def read_layer(layer: str, time_col: str) -> DataFrame:
        rows = transfers_table(spark, layer).read()
        return rows.select(
            "batch_date", "_layer", (lake.run_of(time_col) == 1).alias("first")
        )

    rows = read_layer(lake.bronze, INGESTED_AT).union(
        read_layer(lake.silver, "_silver_timestamp")
    )
    in_bronze = F.col("_layer") == "bronze"
    in_first_run = F.col("first")
    return rows.groupBy("batch_date").agg(
        F.count_if(in_bronze & in_first_run).alias("bronze_rows_first"),
        F.count_if(~in_bronze & in_first_run).alias("silver_rows_first"),
        F.count_if(in_bronze).alias("bronze_rows"),
        F.count_if(~in_bronze).alias("silver_rows"),
    )


def bronze_upi_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new file's compatibility with the bronze schema and the rows it appended.

    A file is rejected entirely if it is unreadable, adds an unknown field or changes a field's
    type. The offending fields are listed so that the sender can be notified.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    transfers_table(spark, lake.bronze).append(extract.table("upi_transactions"))
    return ingest.ingest_compatible_files(extract.table("upi_files"), lake.bronze)


def bronze_upi_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reloaded rows compaction removes from the bronze transfers.

    One row per batch date. Only rows that a later run reloaded from the same file are removed, so
    the silver output is unaffected.
    """
    table = transfers_table(spark, Rehearsal(spark).bronze)
    table.append(Extract(spark, data_dir).table("upi_transactions"))
    removed = (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    report = compaction.compact_reloads(table)
    return report.select(
        "batch_date", "rows_before", "rows_after", removed, "files_after"
    )


def bronze_card_compaction(
    spark: SparkSession, data_dir: str, split_time: str = MIDWEEK
) -> DataFrame:
    """Return daily row and file counts after the card stream is stopped, compacted and resumed.

    Every micro-batch writes a small file to each partition it touches. Equal row and distinct
    message counts show that no duplicates were written.
    """
    lake = Rehearsal(spark)
    table = swipes_table(spark, lake.bronze)
    early, late = split_at(
        Extract(spark, data_dir).table("card_messages"), "timestamp", split_time
    )

    def publish_and_ingest(messages: DataFrame) -> None:
        lake.publish(messages)
        ingest_swipes(spark, lake.topic, lake.bronze, DRAIN_TRIGGER)

    for batch in split_into_time_batches(early, "timestamp"):
        publish_and_ingest(batch)
    report = compaction.compact(table).withColumnRenamed("rows_after", "compacted_rows")
    publish_and_ingest(late)

    by_day = table.read().groupBy(F.col("event_date").alias("day"))
    final_counts = by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*MESSAGE_KEY).alias("message_count"),
    )
    count_cols = (
        "row_count",
        "message_count",
        "compacted_rows",
        "files_before",
        "files_after",
    )
    joined = final_counts.join(
        report, F.col("day").eqNullSafe(F.col("event_date")), "left"
    )
    return joined.select(F.col("day").alias("event_date"), *count_cols).fillna(0)


def silver_upi_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver transfers after an initial load from bronze.

    One row per trimmed id, from its first delivery of at least the minimum amount, with normalized
    codes, a rounded amount, a parsed timestamp and flags for failed and large transfers.
    """
    lake = Rehearsal(spark)
    refine.load_transfers(
        Extract(spark, data_dir).table("upi_transactions"), lake.silver
    )
    return transfers_table(spark, lake.silver).read()


def silver_card_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver swipes after an initial load from bronze.

    One row per event id, from its first delivery with a positive amount, with normalized codes, a
    rounded amount, a fraud flag, a risk tier and the authorization status.
    """
    lake = Rehearsal(spark)
    refine.load_swipes(Extract(spark, data_dir).table("cc_swipes"), lake.silver)
    return swipes_table(spark, lake.silver).read()


def silver_upi_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver transfers after a load from bronze and two merges of the same new files.

    The merge is insert-only, so resends never update an existing transfer and ``loaded_in_run`` is
    1 or 2, never 3.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    records = parse_records(extract.table("upi_files"), amount_as_text(TRANSFER_RECORD))
    new_batch = materialize(build_bronze_transfers(records, TRANSFER_RECORD))
    for bronze in (extract.table("upi_transactions"), new_batch, new_batch):
        refine.load_transfers(bronze, lake.silver)
        lake.end_run()
    silver = transfers_table(spark, lake.silver).read()
    return silver.select(
        "txn_id",
        "status",
        "sender_bank",
        "batch_date",
        "amount_inr",
        "event_timestamp",
        "is_failed",
        "is_large_txn",
        lake.run_of("_silver_timestamp").alias("loaded_in_run"),
    )


def silver_card_merge(
    spark: SparkSession, data_dir: str, new_threshold: float = 0.6
) -> DataFrame:
    """Return the silver swipes after merging new messages twice with a different fraud threshold.

    The new threshold applies to new swipes only. ``loaded_in_run`` is the run that inserted a row.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    history = extract.table("cc_swipes")
    refine.load_swipes(history, lake.silver)
    ingest_swipes(spark, extract.topic(), lake.bronze, DRAIN_TRIGGER)
    bronze = history.unionByName(
        swipes_table(spark, lake.bronze).read(), allowMissingColumns=True
    )
    for _ in range(2):
        lake.end_run()
        refine.load_swipes(bronze, lake.silver, new_threshold)
    silver = swipes_table(spark, lake.silver).read()
    return silver.select(
        "event_id",
        "event_date",
        "amount_usd",
        "fraud_score",
        "is_fraud_flagged",
        "fraud_tier",
        "txn_status",
        lake.run_of("_silver_timestamp").alias("loaded_in_run"),
    )


def silver_upi_status_upsert(
    spark: SparkSession, data_dir: str, split_time: str = "2024-03-18"
) -> DataFrame:
    """Return each transfer's latest state after an early load, a late one and the early one again.

    The upsert keeps the latest delivery, so a pending transfer shows its final status. Neither the
    replay nor a reloaded file restores an older state.
    """
    lake = Rehearsal(spark)
    bronze = Extract(spark, data_dir).table("upi_transactions")
    is_early = is_before(INGESTED_AT, split_time)
    for load_filter in (is_early, ~is_early, is_early):
        refine.update_current_transfers(bronze, lake.silver, load_filter)
    state_cols = ("status", "amount_inr", "is_failed", "is_large_txn", "batch_date")
    current = refine.current_transfers_table(spark, lake.silver).read()
    return current.select("txn_id", *state_cols, INGESTED_AT, "first_ingested_at")


def silver_card_rescore(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 11),
    last_day: date = date(2024, 3, 17),
    threshold: float = 0.6,
) -> DataFrame:
    """Return the silver swipes after rescoring a date range, flagging the rows that changed.

    Only the partitions from ``first_day`` to ``last_day`` are rewritten.
    """
    lake = Rehearsal(spark)
    table = swipes_table(spark, lake.silver)
    refine.load_swipes(Extract(spark, data_dir).table("cc_swipes"), lake.silver)
    risk_cols = ("is_fraud_flagged", "fraud_tier")
    before = materialize(
        table.read().select("event_id", F.struct(*risk_cols).alias("before"))
    )
    refine.rescore_swipes(spark, lake.silver, first_day, last_day, threshold)
    changed = (F.struct(*risk_cols) != F.col("before")).alias("changed")
    joined = table.read().join(before, "event_id")
    return joined.select("event_id", "event_date", "fraud_score", *risk_cols, changed)


def card_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardholder data left in each layer after erasing the cards closed for fraud.

    One row per layer and day, with counts of swipes, anonymous swipes and remaining cards.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    bronze = swipes_table(spark, lake.bronze)
    silver = swipes_table(spark, lake.silver)
    swipes = extract.table("cc_swipes")
    bronze.fed_by(swipes).append(swipes)
    refine.refine_swipe_table(spark, lake.bronze, lake.silver)
    fraud_event_ids = (
        fraud_reports(extract.table("card_disputes")).select("event_id").distinct()
    )
    erasure.erase_cards(lake, silver.read().join(fraud_event_ids, "event_id"))

    rows = bronze.read().unionByName(silver.read(), allowMissingColumns=True)
    return rows.groupBy(F.col("_layer").alias("layer"), "event_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.coalesce(*PERSONAL_COLUMNS).isNull()).alias("anonymous_rows"),
        F.count_distinct("card_token").alias("card_count"),
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of repairing each dead letter and replaying it into silver.

    The outcome is ``unrepairable``, ``invalid``, ``duplicate`` or ``inserted``. Inserted messages
    also include the new silver row's id, amount and status.
    """
    lake = Rehearsal(spark)
    ingest_swipes_with_dead_letters(
        spark, Extract(spark, data_dir).topic(), lake.bronze, DRAIN_TRIGGER
    )
    refine.refine_swipe_table(spark, lake.bronze, lake.silver)
    return refine.replay_dead_letters(spark, lake.bronze, lake.silver)


def flagged_spend_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged card spend by day, risk tier and currency directly from raw messages.

    Gives the same totals as the stored layers in one plan with no writes, for inspecting a topic.
    """
    messages = Extract(spark, data_dir).table("card_messages")
    return gold.aggregate_flagged_spend(refine_swipes(decode_swipes(messages)))


def _write_and_read_back(name: str, summary: DataFrame) -> DataFrame:
    spark = summary.sparkSession
    table = gold_table(spark, Rehearsal(spark).gold, name)
    table.overwrite(summary)
    return table.read()


def gold_upi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transfer volume, failures and large transfers per sending bank and category.

    Rows are grouped by batch date. The total includes failed transfers.
    """
    return _write_and_read_back(
        "gold_upi_daily", gold.build_upi_daily(Extract(spark, data_dir).transfers())
    )


def gold_card_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily card volume, declines and flagged spend per card type, risk tier and currency.

    Rows are grouped by event date. A declined swipe is always flagged, regardless of its tier.
    """
    return _write_and_read_back(
        "gold_card_risk_daily",
        gold.build_card_risk_daily(Extract(spark, data_dir).swipes()),
    )


def gold_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for both payment channels per event date and currency.

    Failed transfers and declined swipes count as unsuccessful and are included in the total.
    """
    extract = Extract(spark, data_dir)
    summary = gold.build_channel_daily(
        extract.transfers("sender_vpa"), extract.swipes()
    )
    return _write_and_read_back("gold_channel_daily", summary)


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every table after one refresh of an empty lake.

    The run fails unless the gold payment counts reconcile with the silver row counts.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    lake.land(extract.table("upi_files"))
    Refresh(lake, lake.landing, extract.topic(), retry_delay=_SHORT_WAIT).run()
    return table_sizes(lake)


def lake_refresh_incremental(
    spark: SparkSession, data_dir: str, split_time: str = MIDWEEK
) -> DataFrame:
    """Return the size of every table after two incremental refreshes.

    Bronze ingests each file, with all its fields, and each message exactly once.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    file_batches = split_at(extract.table("upi_files"), "landed_at", split_time)
    message_batches = split_at(extract.table("card_messages"), "timestamp", split_time)
    refresh = Refresh(
        lake,
        lake.landing,
        lake.topic,
        incremental=True,
        widen=True,
        retry_delay=_SHORT_WAIT,
    )
    for files, messages in zip(file_batches, message_batches):
        lake.land(files)
        lake.publish(messages)
        refresh.run()
    return table_sizes(lake)


def _silver_payments(lake: Rehearsal) -> DataFrame:
    def read_channel(
        channel: str, table_name: str, key_col: str, amount_col: str
    ) -> DataFrame:
        table = lake.tables()[table_name]
        day = F.col(table.partition_by).cast("string")
        rows = table.read().select(
            F.lit(channel), key_col, day, amount_col, "_silver_timestamp"
        )
        return rows.toDF("channel", "business_key", "day", "amount", "loaded_at")

    transfers = read_channel("UPI", "silver_upi", "txn_id", "amount_inr")
    return transfers.union(
        read_channel("CARD", "silver_cards", "event_id", "amount_usd")
    )


def silver_overlapping_loads(
    spark: SparkSession,
    data_dir: str,
    first_until: str = "2024-03-11",
    until: str = "2024-03-25",
) -> DataFrame:
    """Return both silver tables after an initial load followed by two concurrent loads.

    The first load reads rows that arrived before ``first_until``, the second those before
    ``until``, and the third all rows. Each key is stored once; ``loaded_by`` identifies its load.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    transfers = extract.table("upi_transactions")
    swipes = extract.table("cc_swipes")
    started_at = datetime.now(UTC)

    def load(run_number: int, cutoff: str | None) -> None:
        def apply_cutoff(rows: DataFrame, time_col: str) -> DataFrame:
            return rows.filter(is_before(time_col, cutoff)) if cutoff else rows

        now = started_at + timedelta(microseconds=run_number)
        refine.load_transfers(
            apply_cutoff(transfers, INGESTED_AT), lake.silver, now=now
        )
        refine.load_swipes(
            apply_cutoff(swipes, "kafka_timestamp"), lake.silver, now=now
        )

    load(1, first_until)
    concurrent_runs = (2, until), (3, None)
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load), *run)
            for run in concurrent_runs
        ]
    for future in futures:
        future.result()
    run_number = micros_between(F.lit(started_at), "loaded_at").cast("int")
    return _silver_payments(lake).withColumn("loaded_by", run_number).drop("loaded_at")


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    loaded_until: str = "2024-03-15",
    cutoff: str = "2024-03-18",
) -> DataFrame:
    """Report the rows archived from each bronze partition and the final silver row counts.

    Silver starts with the rows ingested before ``loaded_until``. Rows ingested before ``cutoff``
    are archived unless silver still needs them. Silver is then loaded from the remaining rows.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    loaders = {"bronze_upi": refine.load_transfers, "bronze_cards": refine.load_swipes}
    for (name, load), source in zip(loaders.items(), ("upi_transactions", "cc_swipes")):
        rows = extract.table(source)
        lake.tables()[name].fed_by(rows).append(rows)
        load(rows.filter(is_before(INGESTED_AT, loaded_until)), lake.silver)
    report = retention.archive_expired(lake, f"{lake.root}/archive", cutoff)
    for name, load in loaders.items():
        load(lake.tables()[name].read(), lake.silver)

    silver = _silver_payments(lake).select(
        "channel", "day", F.lit(1).alias("silver_rows")
    )
    combined = report.unionByName(silver, allowMissingColumns=True)
    totals = [F.sum(name).alias(name) for name in combined.columns[2:]]
    return combined.groupBy("channel", "day").agg(*totals).fillna(0)


def gold_card_star(
    spark: SparkSession, data_dir: str, salt: str = _SAMPLE_SALT
) -> DataFrame:
    """Return the swipe facts joined to the card dimension and the point-in-time merchant version.

    One row per swipe. Cards are pseudonymized with a salted hash, and no table identifies a person.
    """
    lake = Rehearsal(spark)
    extract = Extract(spark, data_dir)
    star.publish_star(
        extract.swipes(), extract.table("merchant_categories"), lake.gold, salt
    )
    return star.read_star(spark, lake.gold).select(
        "event_id",
        "event_date",
        "card_key",
        "card_first_seen",
        "merchant_id",
        "merchant_key",
        F.col("version").alias("merchant_version"),
        "merchant_name",
        "city",
        "sector",
        "currency",
        "amount_usd",
        "txn_status",
        "fraud_tier",
    )
