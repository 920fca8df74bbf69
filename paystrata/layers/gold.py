"""Gold layer: daily aggregates of silver. Null keys are kept; currencies are never mixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import decimal_sum, safe_divide, total
from paystrata.functions.risk import was_declined
from paystrata.functions.times import utc_date
from paystrata.layers.bronze import INGESTED_AT

TRANSFER_CURRENCY = "INR"

UPI_DAILY_GRAIN = ("batch_date", "sender_bank", "category")
CARD_RISK_GRAIN = ("event_date", "card_type", "fraud_tier", "currency")
CHANNEL_GRAIN = ("event_date", "channel", "currency")


def transfers_to_payments(transfers: DataFrame, *extra_cols: str) -> DataFrame:
    """Map silver transfers to the ``payments`` schema, keeping any ``extra_cols``."""
    return transfers.select(
        F.lit("UPI").alias("channel"),
        F.col("event_timestamp").alias("event_time"),
        utc_date("event_timestamp").alias("event_date"),
        F.col("sender_vpa").alias("payer"),
        F.lit(TRANSFER_CURRENCY).alias("currency"),
        F.col("amount_inr").alias("amount"),
        F.col("is_failed").alias("unsuccessful"),
        INGESTED_AT,
        *extra_cols,
    )


def swipes_to_payments(swipes: DataFrame) -> DataFrame:
    """Map silver swipes to the ``payments`` schema."""
    return swipes.select(
        F.lit("CARD").alias("channel"),
        "event_time",
        "event_date",
        F.col("card_token").alias("payer"),
        "currency",
        F.col("amount_usd").alias("amount"),
        was_declined().alias("unsuccessful"),
        INGESTED_AT,
    )


def payments(transfers: DataFrame, swipes: DataFrame) -> DataFrame:
    """Union both silver feeds into a common schema, dated by event time."""
    return transfers_to_payments(transfers).unionByName(swipes_to_payments(swipes))


def aggregate_upi_daily_counts(transfers: DataFrame) -> DataFrame:
    """Compute the daily UPI metrics that are additive across batches."""
    return transfers.groupBy(*UPI_DAILY_GRAIN).agg(
        F.count("*").alias("txn_count"),
        F.count_if("is_failed").alias("failed_count"),
        F.count_if("is_large_txn").alias("large_count"),
        decimal_sum("amount_inr").alias("total_amount"),
    )


def finish_upi_daily(counts: DataFrame) -> DataFrame:
    """Cast the aggregated UPI total to double and add the failure rate."""
    return counts.withColumns(
        {
            "total_amount": F.col("total_amount").cast("double"),
            "failure_rate": safe_divide("failed_count", "txn_count"),
        }
    )


def build_upi_daily(transfers: DataFrame) -> DataFrame:
    """Aggregate volume, failures and large transfers by batch date, sender bank and category."""
    return finish_upi_daily(aggregate_upi_daily_counts(transfers))


def _flagged_spend_aggregates() -> list[Column]:
    return [
        F.count_if("is_fraud_flagged").alias("flagged_count"),
        total("amount_usd").alias("total_amount"),
        total("amount_usd", where="is_fraud_flagged").alias("flagged_amount"),
    ]


def build_card_risk_daily(swipes: DataFrame) -> DataFrame:
    """Aggregate volume, declines and flagged spend by day, card type, risk tier and currency."""
    return swipes.groupBy(*CARD_RISK_GRAIN).agg(
        F.count("*").alias("txn_count"),
        F.count_if(was_declined()).alias("declined_count"),
        *_flagged_spend_aggregates(),
    )


def aggregate_flagged_spend(swipes: DataFrame) -> DataFrame:
    """Aggregate flagged card spend by day, risk tier and currency."""
    grouped = swipes.groupBy("event_date", "fraud_tier", "currency")
    return grouped.agg(F.count("*").alias("txn_count"), *_flagged_spend_aggregates())


def aggregate_channel_counts(payments_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute additive payment metrics, grouped by ``CHANNEL_GRAIN`` and any ``extra_keys``."""
    return payments_df.groupBy(*CHANNEL_GRAIN, *extra_keys).agg(
        F.count("*").alias("txn_count"),
        F.count_if("unsuccessful").alias("unsuccessful_count"),
        decimal_sum("amount").alias("total_amount"),
    )


def finalize_channel_daily(counts: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_channel_counts`` to the daily channel grain."""
    return counts.groupBy(*CHANNEL_GRAIN).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("unsuccessful_count").alias("unsuccessful_count"),
        total("total_amount").alias("total_amount"),
    )


def build_channel_daily(transfers: DataFrame, swipes: DataFrame) -> DataFrame:
    """Aggregate UPI and card payments by event date, channel and currency."""
    return finalize_channel_daily(aggregate_channel_counts(payments(transfers, swipes)))
