"""Reports on merchants, from silver swipes. The data may be heavily skewed toward one merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import decimal_sum, safe_divide
from paystrata.functions.risk import was_declined
from paystrata.operators.ordered import (
    OrderSpec,
    Scan,
    next_value,
    previous_value,
    rows_after,
    rows_before,
    compute_with_skew_split,
)
from paystrata.operators.ranking import top_with_totals
from paystrata.operators.skew import join_lookup
from paystrata.reports.disputes import with_dispute_flag

_ATTRIBUTES = ["merchant_name", "mcc", "city"]


def top_merchants(
    swipes: DataFrame, categories: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top merchants by approved spend per day, sector and currency."""
    market_keys = ["event_date", "sector", "currency"]
    approved = swipes.filter(~was_declined()).dropna(
        subset=["merchant_id", "event_date"]
    )
    enriched = join_lookup(approved, categories, ["mcc"], "left").fillna(
        {"sector": "UNKNOWN"}
    )
    merchant_spend = enriched.groupBy(*market_keys, "merchant_id").agg(
        F.count("*").alias("txn_count"), decimal_sum("amount_usd").alias("spent")
    )
    order = [F.desc("spent"), "merchant_id"]
    ranked = top_with_totals(
        merchant_spend, market_keys, order, top_n, "position", all_spent=F.sum("spent")
    )
    return ranked.select(
        *market_keys,
        "position",
        "merchant_id",
        "txn_count",
        F.col("spent").cast("double").alias("total_amount"),
        safe_divide("spent", "all_spent").alias("spend_share"),
    )


def scorecard(swipes: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return each merchant's latest name with its activity, decline, risk and dispute metrics."""
    labeled = with_dispute_flag(
        swipes.filter(F.isnotnull("merchant_id")), disputes, "is_disputed"
    )
    name_by_time = F.struct("event_time", "event_id", "merchant_name")
    return labeled.groupBy("merchant_id").agg(
        F.max(F.when(F.isnotnull("merchant_name"), name_by_time))[
            "merchant_name"
        ].alias("merchant_name"),
        F.count("*").alias("txn_count"),
        F.count_distinct("card_token").alias("card_count"),
        F.count_distinct("terminal_id").alias("terminal_count"),
        safe_divide(F.count_if(was_declined()), F.count("*")).alias("decline_rate"),
        safe_divide(F.count_if("is_fraud_flagged"), F.count("*")).alias("flagged_rate"),
        F.count_if(F.col("fraud_tier") == "HIGH").alias("high_risk_count"),
        F.count_if("is_disputed").alias("disputed_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def history(swipes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 merchant dimension that tracks changes to name, category and city."""
    observations = swipes.dropna(
        subset=["merchant_id", "event_time", *_ATTRIBUTES]
    ).select(
        "merchant_id",
        "event_id",
        F.unix_micros("event_time").alias("at"),
        F.struct(*_ATTRIBUTES).alias("shown"),
    )
    order = OrderSpec(["merchant_id"], "at", ["event_id"])

    def build_versions(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(
            df, order, shown_before=previous_value("shown"), remaining=rows_after()
        )
        changes = df.filter(~F.col("shown").eqNullSafe(F.col("shown_before"))).drop(
            "shown_before"
        )
        next_change = next_value(F.struct("at", "remaining"))
        return scan(changes, order, older=rows_before(), next=next_change)

    return compute_with_skew_split(observations, order.keys, build_versions).select(
        "merchant_id",
        (F.col("older") + 1).cast("int").alias("version"),
        "shown.*",
        F.timestamp_micros("at").alias("valid_from"),
        F.timestamp_micros("next.at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
        (F.col("remaining") - F.coalesce("next.remaining", F.lit(-1))).alias(
            "swipe_count"
        ),
    )
