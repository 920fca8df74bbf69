"""Detect distribution drift in a feed, which row-level rules cannot catch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column
from paystrata.functions.money import to_decimal_amount
from paystrata.functions.times import utc_date

# Additive smoothing keeps the index finite when a value is missing from either distribution.
_SMOOTHING = 0.5


def daily_drift(
    rows: DataFrame,
    date_col: ColumnOrName,
    fields: Mapping[str, ColumnOrName],
    baseline_days: int = 7,
) -> DataFrame:
    """Compute the population stability index (PSI) per field and day against a trailing baseline.

    By convention, a PSI above 0.25 indicates significant drift. Null is a separate category. The
    input is scanned once, and only the daily counts are replicated across the baseline window.
    """
    field_structs = [
        F.struct(
            F.lit(name).alias("field"), column(value).cast("string").alias("value")
        )
        for name, value in fields.items()
    ]
    unpivoted_df = rows.select(
        column(date_col).alias("day"), F.inline(F.array(*field_structs))
    ).dropna(subset="day")
    daily_counts = unpivoted_df.groupBy("field", "value", "day").count()
    exploded_df = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    is_current_day = F.col("age") == 0
    count = F.col("count")
    value_counts = exploded_df.groupBy(
        "field", "value", F.date_add("day", "age").alias("event_date")
    ).agg(
        F.sum(F.when(is_current_day, count).otherwise(0)).alias("now"),
        F.sum(F.when(is_current_day, 0).otherwise(count)).alias("before"),
    )

    # The totals in the log term cancel out, so counts do not need to be normalized first.
    current = F.col("now") + _SMOOTHING
    baseline = F.col("before") + _SMOOTHING
    log_ratio = F.log(current / baseline)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    daily_stats = value_counts.groupBy("field", "event_date").agg(
        F.sum("now").alias("txn_count"),
        F.sum("before").alias("baseline_count"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.round(F.abs(psi), 6).alias("stability_index"),
    )
    return daily_stats.filter((F.col("txn_count") > 0) & (F.col("baseline_count") > 0))


def _digit_count(amount_col: str) -> Column:
    return F.length(F.floor(to_decimal_amount(amount_col)).cast("string"))


def feed_drift(
    transfers: DataFrame, swipes: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compute ``daily_drift`` for categorical columns and amount magnitudes in both silver feeds."""

    def compute_drift(
        df: DataFrame, channel: str, date_col: Column, amount_col: str, *code_cols: str
    ) -> DataFrame:
        fields = {
            **{name: name for name in code_cols},
            "amount_digits": _digit_count(amount_col),
        }
        drift_df = daily_drift(df, date_col, fields, baseline_days)
        return drift_df.select(F.lit(channel).alias("channel"), "*")

    transfer_cols = "status", "category", "sender_bank"
    swipe_cols = "txn_status", "card_type", "pos_entry_mode", "country", "fraud_tier"
    upi_drift = compute_drift(
        transfers, "UPI", utc_date("event_timestamp"), "amount_inr", *transfer_cols
    )
    return upi_drift.union(
        compute_drift(swipes, "CARD", F.col("event_date"), "amount_usd", *swipe_cols)
    )
