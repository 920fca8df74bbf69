"""Fraud signals based on the sequence of transfers between two accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import to_decimal_amount, is_finite
from paystrata.functions.risk import LARGE_TRANSFER
from paystrata.functions.times import DAY, MINUTE, SECOND
from paystrata.operators.ordered import (
    OrderSpec,
    aggregate_earlier,
    aggregate_later,
    ordered_scan,
)
from paystrata.operators.skew import find_hot_keys

ACCOUNT_PAIR_KEY = ["sender_vpa", "receiver_vpa"]


def is_money_movement() -> Column:
    """Check that a transfer did not fail and is between two distinct, non-null accounts."""
    return ~F.col("is_failed") & (F.col("sender_vpa") != F.col("receiver_vpa"))


def build_transfer_timeline(
    transfers: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select transfers with non-null accounts and time, adding ``at`` in epoch microseconds."""
    valid_transfers = transfers.dropna(subset=[*ACCOUNT_PAIR_KEY, "event_timestamp"])
    return valid_transfers.select(
        "txn_id",
        *ACCOUNT_PAIR_KEY,
        F.unix_micros("event_timestamp").alias("at"),
        *extra_cols,
    )


def has_skewed_accounts(timeline: DataFrame, row_count: int) -> bool:
    """Check for hot (account, ``period``) keys in a timeline of ``row_count`` transfers."""
    account_periods = timeline.select(
        F.explode(F.array(*ACCOUNT_PAIR_KEY)).alias("account"), "period"
    )
    return bool(find_hot_keys(account_periods, account_periods.columns, row_count))


def retries(transfers: DataFrame, window_micros: int = 30 * MINUTE) -> DataFrame:
    """Match each failed transfer to its first successful retry within the window, if any.

    A retry has the same sender, receiver and amount.
    """
    successful_attempt = F.when(~F.col("is_failed"), F.struct("at", "txn_id"))
    attempts = ordered_scan(
        build_transfer_timeline(
            transfers.filter(is_finite("amount_inr")), "amount_inr", "is_failed"
        ),
        OrderSpec([*ACCOUNT_PAIR_KEY, "amount_inr"], "at"),
        retry=aggregate_later(F.min, successful_attempt),
    )
    retry_delay = F.col("retry.at") - F.col("at")
    is_recovered = (retry_delay <= window_micros).eqNullSafe(True)
    return attempts.filter("is_failed").select(
        "txn_id",
        *ACCOUNT_PAIR_KEY,
        "amount_inr",
        is_recovered.alias("recovered"),
        F.when(is_recovered, F.col("retry.txn_id")).alias("retry_txn_id"),
        F.when(is_recovered, retry_delay / SECOND).alias("retry_seconds"),
    )


def find_split_transfers(
    transfers: DataFrame,
    window_micros: int = DAY,
    min_transfers: int = 3,
    threshold: int = LARGE_TRANSFER,
) -> DataFrame:
    """Find small transfers whose rolling total for the account pair exceeds ``threshold``.

    The window must contain at least ``min_transfers`` small transfers.
    """
    small_transfers = transfers.filter(is_money_movement() & ~F.col("is_large_txn"))
    running_totals = ordered_scan(
        build_transfer_timeline(
            small_transfers, to_decimal_amount("amount_inr").alias("amount")
        ),
        OrderSpec(ACCOUNT_PAIR_KEY, "at"),
        parts=aggregate_earlier(F.sum, F.lit(1), by=0),
        parts_before=aggregate_earlier(F.sum, F.lit(1), by=window_micros + 1),
        sent=aggregate_earlier(F.sum, "amount", by=0),
        sent_before=aggregate_earlier(F.sum, "amount", by=window_micros + 1),
        first_at=aggregate_later(F.min, "at", by=-window_micros),
    )
    window_count = F.col("parts") - F.col("parts_before")
    window_amount = F.col("sent") - F.col("sent_before")
    return running_totals.filter(
        (window_count >= min_transfers) & (window_amount > threshold)
    ).select(
        "txn_id",
        *ACCOUNT_PAIR_KEY,
        F.timestamp_micros("at").alias("event_timestamp"),
        window_count.alias("window_count"),
        window_amount.cast("double").alias("window_amount"),
        F.timestamp_micros("first_at").alias("window_first_at"),
    )
