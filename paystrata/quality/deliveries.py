"""Audits of bronze records that silver rejected or dropped as duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import round_amount
from paystrata.functions.risk import MIN_TRANSFER, txn_status
from paystrata.functions.text import trim_key, normalize_code, txn_hash
from paystrata.functions.times import SECOND, micros_between
from paystrata.layers import silver
from paystrata.layers.bronze import INGESTED_AT
from paystrata.operators.skew import join_lookup
from paystrata.sources.lake import open_table

FINAL_STATUSES = ("SUCCESS", "FAILED", "REVERSED")


def _rejection_reason(key: str, is_valid_amount: Column) -> Column:
    reason = F.when(~silver.has_business_key(key), "missing_key")
    return reason.when(~is_valid_amount.eqNullSafe(True), "bad_amount")


def transfer_rejection_reason(min_amount: float = MIN_TRANSFER) -> Column:
    """Return the reason silver rejects a bronze transfer, or null if it is valid."""
    return _rejection_reason("txn_id", silver.meets_min_amount(min_amount))


def swipe_rejection_reason() -> Column:
    """Return the reason silver rejects a bronze swipe, or null if it is valid."""
    return _rejection_reason("event_id", silver.has_positive_amount())


def quarantine(
    transfers: DataFrame,
    swipes: DataFrame,
    output_path: str,
    min_amount: float = MIN_TRANSFER,
) -> None:
    """Overwrite each feed's quarantine table with its full rejected rows and their ``_reason``."""
    for name, partition_col, bronze_df, reason in (
        (
            "upi_quarantine",
            "batch_date",
            transfers,
            transfer_rejection_reason(min_amount),
        ),
        ("cc_quarantine", "event_date", swipes, swipe_rejection_reason()),
    ):
        rejected_df = bronze_df.withColumn("_reason", reason).filter(
            F.isnotnull("_reason")
        )
        open_table(
            bronze_df.sparkSession, f"{output_path}/{name}", partition_col
        ).overwrite(rejected_df)


def reconcile(
    bronze_transfers: DataFrame,
    silver_transfers: DataFrame,
    bronze_swipes: DataFrame,
    silver_swipes: DataFrame,
    min_amount: float = MIN_TRANSFER,
) -> DataFrame:
    """Count the bronze rows rejected, deduplicated or loaded into silver per channel and day."""

    def label_rows(
        df: DataFrame, channel: str, date_col: str, status: Column
    ) -> DataFrame:
        group_cols = F.lit(channel).alias("channel"), F.col(date_col).cast(
            "string"
        ).alias("day")
        return df.select(*group_cols, F.coalesce(status, F.lit("valid")).alias("fate"))

    def count_status(status: str) -> Column:
        return F.count_if(F.col("fate") == status)

    labeled_df = (
        label_rows(
            bronze_transfers, "UPI", "batch_date", transfer_rejection_reason(min_amount)
        )
        .union(label_rows(silver_transfers, "UPI", "batch_date", F.lit("silver")))
        .union(
            label_rows(bronze_swipes, "CARD", "event_date", swipe_rejection_reason())
        )
        .union(label_rows(silver_swipes, "CARD", "event_date", F.lit("silver")))
    )
    return labeled_df.groupBy("channel", "day").agg(
        (F.count("*") - count_status("silver")).alias("bronze_rows"),
        count_status("missing_key").alias("missing_key_rows"),
        count_status("bad_amount").alias("bad_amount_rows"),
        (count_status("valid") - count_status("silver")).alias("duplicate_rows"),
        count_status("silver").alias("silver_rows"),
    )


def find_conflicts(transfers: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return payments whose valid bronze records have conflicting amounts or outcomes.

    Conflicts are detected by comparing min and max, so distinct counts run only on affected keys.
    """

    def normalize_feed(
        df: DataFrame, channel: str, key: Column, outcome: Column
    ) -> DataFrame:
        return df.select(
            F.lit(channel).alias("channel"),
            key.alias("business_key"),
            round_amount("amount").alias("amount"),
            # Wrap in a struct so that a null status counts as a distinct outcome.
            F.struct(outcome.alias("value")).alias("outcome"),
        )

    transfers = silver.valid_transfers(transfers)
    swipes = silver.valid_swipes(swipes)
    deliveries = normalize_feed(
        transfers, "UPI", F.col(silver.TRIMMED_ID), normalize_code("status")
    ).union(
        normalize_feed(swipes, "CARD", F.col("event_id"), txn_status("is_declined"))
    )
    key_cols = ["channel", "business_key"]
    has_conflict = (F.min("amount") != F.max("amount")) | (
        F.min("outcome") != F.max("outcome")
    )
    conflict_keys = (
        deliveries.groupBy(key_cols)
        .agg(has_conflict.alias("differs"))
        .filter("differs")
        .select(key_cols)
    )
    conflicts = join_lookup(deliveries, conflict_keys, key_cols)
    return conflicts.groupBy(key_cols).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("amount").alias("amount_versions"),
        F.count_distinct("outcome").alias("outcome_versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def pending_settlements(
    bronze_transfers: DataFrame, silver_transfers: DataFrame
) -> DataFrame:
    """Return transfers pending in silver, with their earliest final status in bronze, if any."""
    status = normalize_code("status")
    outcome = F.struct(
        F.col(INGESTED_AT).alias("settled_at"), status.alias("settled_status")
    )
    outcomes = (
        silver.valid_transfers(bronze_transfers)
        .filter(status.isin(*FINAL_STATUSES))
        .groupBy(F.col(silver.TRIMMED_ID).alias("txn_id"))
        .agg(F.min(outcome).alias("outcome"))
    )
    pending_df = silver_transfers.filter(F.col("status") == "PENDING")
    return pending_df.join(outcomes, "txn_id", "left").select(
        "txn_id",
        "sender_bank",
        "amount_inr",
        F.col(INGESTED_AT).alias("pending_since"),
        "outcome.settled_status",
        "outcome.settled_at",
        (micros_between(INGESTED_AT, "outcome.settled_at") / SECOND).alias(
            "waited_seconds"
        ),
    )


def hash_collisions(transfers: DataFrame) -> DataFrame:
    """Return the distinct transfer IDs whose ``txn_hash`` collides with that of another ID."""
    txn_ids = transfers.select(trim_key("txn_id").alias("txn_id")).distinct()
    ids_per_hash = F.count("*").over(Window.partitionBy("txn_hash"))
    hashed_df = txn_ids.withColumn("txn_hash", txn_hash("txn_id"))
    return hashed_df.withColumn("ids_sharing", ids_per_hash).filter(
        F.col("ids_sharing") > 1
    )
