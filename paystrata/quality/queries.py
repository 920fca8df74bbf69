"""Data quality reports that run on an extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.extracts import Extract
from paystrata.layers.bronze import INGESTED_AT, MESSAGE_KEY
from paystrata.layers.gold import build_upi_daily
from paystrata.layers.silver import valid_transfers
from paystrata.quality import deliveries, drift, feeds, files
from paystrata.quality.checks import (
    AcceptedValues,
    NotNull,
    ForeignKey,
    Rule,
    Unique,
    check_tables,
)
from paystrata.quality.profile import profile_columns
from paystrata.sources.landing import is_document
from paystrata.sources.scratch import create_scratch_folder

# Expectations for a clean feed. Unlike the refresh invariants, some of these fail on real data.
EXPECTATIONS = (
    NotNull("bronze_cards", "event_id"),
    Unique("bronze_cards", "event_id"),
    Unique("silver_upi", "txn_id"),
    NotNull("silver_upi", "event_timestamp"),
    AcceptedValues("silver_upi", "status", ("SUCCESS", "FAILED", "PENDING")),
    ForeignKey("silver_upi", "receiver_bank", "banks", "bank_code"),
    Unique("silver_cards", "event_id"),
    AcceptedValues("silver_cards", "fraud_tier", ("HIGH", "MEDIUM", "LOW")),
    ForeignKey("silver_cards", "mcc", "merchant_categories", "mcc"),
    NotNull("gold_upi_daily", "batch_date"),
    ForeignKey("gold_upi_daily", "sender_bank", "banks", "bank_code"),
)


def table_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = EXPECTATIONS
) -> DataFrame:
    """Count the rows that violate each rule.

    One row per rule, including rules that pass. Nulls only violate rules that forbid them.
    """
    extract = Extract(spark, data_dir)
    transfers = extract.transfers()
    tables = {
        "bronze_cards": extract.table("cc_swipes"),
        "silver_upi": transfers,
        "silver_cards": extract.swipes(),
        "gold_upi_daily": build_upi_daily(transfers),
        "banks": extract.table("banks"),
        "merchant_categories": extract.table("merchant_categories"),
    }
    return check_tables(tables, rules)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both bronze tables.

    Includes null and exact distinct counts and, for strings, blank and padded counts and the
    maximum length. Useful when designing cleaning rules.
    """
    transfer_profile, swipe_profile = (
        profile_columns(name, Extract(spark, data_dir).table(name))
        for name in ("upi_transactions", "cc_swipes")
    )
    return transfer_profile.union(swipe_profile)


def upi_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's JSON layout and its loaded and skipped record counts.

    Ingestion reads only a file's first JSON document and silently skips the rest. This report
    identifies the senders whose records are lost as a result.
    """
    return files.audit_files(Extract(spark, data_dir).table("upi_files"))


def upi_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the transfer feed, with first and last seen times.

    Nested fields are listed as ``parent.child``. The feed declares no schema, so this report is
    used to detect schema drift.
    """
    return files.discover_fields(Extract(spark, data_dir).table("upi_files"))


def card_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the card messages, including those dropped at ingestion.

    One row per field path and type, with its message count and first and last seen times.
    """
    return feeds.payload_fields(Extract(spark, data_dir).table("card_messages"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows, then reconcile bronze and silver row counts.

    Per channel and day, the missing-key, invalid-amount, duplicate and retained rows sum to the
    bronze row count.
    """
    extract = Extract(spark, data_dir)
    transfers = extract.table("upi_transactions")
    swipes = extract.table("cc_swipes")
    deliveries.quarantine(transfers, swipes, create_scratch_folder(spark, "quarantine"))
    return deliveries.reconcile(
        transfers, extract.transfers(), swipes, extract.swipes()
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments redelivered with conflicting amounts or outcomes.

    One row per conflicting payment. Silver keeps only the first version, which may be incorrect.
    """
    extract = Extract(spark, data_dir)
    return deliveries.find_conflicts(
        extract.table("upi_transactions"), extract.table("cc_swipes")
    )


def upi_pending_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of transfers left pending in silver by first-write-wins deduplication.

    One row per pending transfer, with the first terminal status delivered and the time until it
    arrived. Both are null if the transfer has not settled.
    """
    extract = Extract(spark, data_dir)
    return deliveries.pending_settlements(
        extract.table("upi_transactions"), extract.transfers()
    )


def txn_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose short hash collides with another transfer's.

    The hash has only 31 bits, and using it as a join key produces false matches for these transfers.
    """
    bronze = Extract(spark, data_dir).table("upi_transactions")
    return deliveries.hash_collisions(valid_transfers(bronze))


def _topic_history(extract: Extract) -> DataFrame:
    ingested = extract.table("cc_swipes").select(*MESSAGE_KEY, "kafka_timestamp")
    return ingested.union(
        extract.table("card_messages").select(*MESSAGE_KEY, "timestamp")
    )


def card_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card message offsets that are neither in bronze nor pending in the topic.

    One row per range of missing offsets in a partition. Ingestion skips these gaps without failing.
    """
    return feeds.offset_gaps(_topic_history(Extract(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swipe arrival delays and how many swipes arrive after their event date.

    One row per arrival date and delay bucket, over all bronze rows.
    """
    return feeds.late_arrivals(Extract(spark, data_dir).table("cc_swipes"))


def gold_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the completeness of each day's payment count as late data arrives.

    One row per channel, event date and observed ingestion lag in days.
    """
    return feeds.day_completeness(Extract(spark, data_dir).payments())


def card_ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the card ingestion backlog per topic partition at 15-minute intervals.

    An interval is omitted only if it has no arrivals, no ingested messages and no backlog.
    """
    return feeds.ingest_backlog(Extract(spark, data_dir).table("cc_swipes"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the distribution of codes and amounts against the preceding week.

    One row per channel, field and day. A stability index above 0.25 warrants investigation.
    """
    extract = Extract(spark, data_dir)
    return drift.feed_drift(extract.transfers(), extract.swipes())


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in feed or ingestion activity that exceed the refresh interval.

    One row per gap in the card topic, card ingestion or the landing folder.
    """
    extract = Extract(spark, data_dir)
    documents = extract.table("upi_files").filter(is_document("file_name"))
    return feeds.find_time_gaps(
        {
            "card_topic": _topic_history(extract).select("kafka_timestamp"),
            "card_ingest": extract.table("cc_swipes").select(INGESTED_AT),
            "upi_landing": documents.select("landed_at"),
        }
    )
