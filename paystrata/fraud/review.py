"""Fraud threshold tuning and sampling for manual review."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.risk import is_fraud_flagged, was_declined
from paystrata.functions.text import pseudonymize
from paystrata.operators.ranking import top_with_totals
from paystrata.reports.disputes import with_fraud_label


def sweep_thresholds(
    swipes: DataFrame,
    disputes: DataFrame,
    threshold_pcts: Iterable[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute precision and recall for each threshold in a single pass over approved swipes."""
    is_fraud = F.col("is_fraud")

    def count_outcomes(threshold_pct: int) -> Column:
        is_flagged = is_fraud_flagged("fraud_score", F.lit(False), threshold_pct / 100)
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_flagged & is_fraud).alias("caught_count"),
            (F.count_if(is_fraud) - F.count_if(is_flagged & is_fraud)).alias(
                "missed_count"
            ),
        )

    labelled = with_fraud_label(swipes.filter(~was_declined()), disputes)
    outcomes = labelled.agg(
        F.array(*map(count_outcomes, threshold_pcts)).alias("all")
    ).select(F.inline("all"))
    return outcomes.withColumns(
        {
            "flag_precision": safe_divide("caught_count", "flagged_count"),
            "flag_recall": safe_divide(
                "caught_count", F.col("caught_count") + F.col("missed_count")
            ),
        }
    )


def review_sample(
    swipes: DataFrame, per_stratum: int = 20, seed: str = "review"
) -> DataFrame:
    """Draw a weighted sample stratified by day and risk tier, hashing IDs for reproducibility."""
    stratum_cols = ["event_date", "fraud_tier"]
    hashed = swipes.select(
        "event_id", *stratum_cols, pseudonymize("event_id", seed).alias("lot")
    )
    sampled = top_with_totals(
        hashed,
        stratum_cols,
        ["lot"],
        per_stratum,
        "draw_order",
        stratum_size=F.count("*"),
    )
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    return sampled.drop("lot").withColumn("weight", weight)
