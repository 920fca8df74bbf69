"""Business rules for flagging payments. Flags are never null; NaN compares above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column

# Default thresholds: rupees for transfers, the feed's 0-to-1 score for swipes.
MIN_TRANSFER = 1.0
LARGE_TRANSFER = 10_000
FRAUD_THRESHOLD = 0.75
HIGH_RISK_SCORE = 0.9


def _null_to_false(condition: ColumnOrName) -> Column:
    return F.coalesce(column(condition), F.lit(False))


def is_failed(status: ColumnOrName) -> Column:
    """Check whether a normalized transfer status is ``FAILED``."""
    return column(status).eqNullSafe("FAILED")


def is_large_txn(amount: ColumnOrName, threshold: float = LARGE_TRANSFER) -> Column:
    """Check whether a rounded amount is strictly above the threshold."""
    return _null_to_false(column(amount) > threshold)


def is_fraud_flagged(
    score: ColumnOrName, is_declined: ColumnOrName, threshold: float = FRAUD_THRESHOLD
) -> Column:
    """Check whether a swipe was declined or its score is at or above the threshold."""
    return _null_to_false(is_declined) | _null_to_false(column(score) >= threshold)


def fraud_tier(
    score: ColumnOrName,
    threshold: float = FRAUD_THRESHOLD,
    high_threshold: float = HIGH_RISK_SCORE,
) -> Column:
    """Classify a swipe as ``HIGH``, ``MEDIUM`` or ``LOW`` by score alone; null is ``LOW``."""
    score = column(score)
    return (
        F.when(score >= high_threshold, "HIGH")
        .when(score >= threshold, "MEDIUM")
        .otherwise("LOW")
    )


def txn_status(is_declined: ColumnOrName) -> Column:
    """Return ``DECLINED`` if the issuer declined the swipe, otherwise ``APPROVED``."""
    return F.when(column(is_declined), "DECLINED").otherwise("APPROVED")


def was_declined(status: ColumnOrName = "txn_status") -> Column:
    """Check whether a silver swipe was declined."""
    return column(status) == "DECLINED"
