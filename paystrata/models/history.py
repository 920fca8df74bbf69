"""Point-in-time card history features for each swipe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import is_finite, safe_divide
from paystrata.functions.risk import was_declined
from paystrata.functions.times import HOUR, SECOND, utc_hour
from paystrata.operators.ordered import (
    Measure,
    OrderSpec,
    aggregate_earlier,
    ordered_scan,
)

# Swipe attributes used to profile a cardholder's typical behavior.
HABIT_COLUMNS = ("country", "pos_entry_mode", "time_of_day")

# Running sums use fixed-point integers (thousandths) so that they do not depend on row order.
_SCALE = 1000


def feed_score() -> Column:
    """Return the feed's fraud score, replacing null and NaN with 0."""
    return F.coalesce(F.nanvl("fraud_score", F.lit(0.0)), F.lit(0.0))


def card_history(swipes_df: DataFrame) -> DataFrame:
    """Return each swipe with aggregates over strictly earlier swipes on the same card.

    ``same_<habit>`` counts earlier swipes with the same value in that column. A swipe with a null
    card token or event time has no history and is excluded from the history of other swipes.
    """
    has_card_and_time = F.isnotnull("card_token") & F.isnotnull("event_time")
    features_df = swipes_df.select(
        "event_id",
        "event_time",
        "card_token",
        "mcc",
        "country",
        "pos_entry_mode",
        "fraud_score",
        F.floor(utc_hour("event_time") / 4).alias("time_of_day"),
        F.when(is_finite("amount_usd"), F.log1p("amount_usd")).alias("log_amount"),
        was_declined().alias("declined"),
        F.when(~has_card_and_time, F.col("event_id")).alias("alone"),
        F.coalesce(F.unix_micros("event_time"), F.lit(0)).alias("at"),
    )
    totals_df = ordered_scan(
        features_df, OrderSpec(["card_token", "alone"], "at"), **_running_totals()
    )
    mean = safe_divide("amounts", "priced") / _SCALE
    recent_count = F.col("prior_swipes") - F.col("swipes_hour_ago")
    return totals_df.withColumns(
        {
            "usual_log_amount": mean,
            "log_amount_variance": F.greatest(
                safe_divide("squares", "priced") / _SCALE - mean * mean, F.lit(0.0)
            ),
            "seconds_since_first": (F.col("at") - F.col("first_at")) / SECOND,
            "seconds_since_last": (F.col("at") - F.col("last_at")) / SECOND,
            "recent_swipes": recent_count,
            "recent_score": safe_divide(
                F.col("scores") - F.col("scores_hour_ago"), recent_count
            )
            / _SCALE,
        }
    )


def _running_totals() -> dict[str, Measure]:
    def to_fixed_point(value: Column) -> Column:
        return F.floor(value * _SCALE + 0.5)

    one, log_amount = F.lit(1), F.col("log_amount")
    score = to_fixed_point(F.least(F.greatest(feed_score(), F.lit(0.0)), F.lit(1.0)))
    return {
        **{
            f"same_{habit_col}": aggregate_earlier(F.sum, one).with_same(habit_col)
            for habit_col in HABIT_COLUMNS
        },
        "prior_swipes": aggregate_earlier(F.sum, one),
        "first_at": aggregate_earlier(F.min, "at"),
        "last_at": aggregate_earlier(F.max, "at"),
        "priced": aggregate_earlier(F.sum, log_amount.isNotNull().cast("int")),
        "amounts": aggregate_earlier(F.sum, to_fixed_point(log_amount)),
        "squares": aggregate_earlier(F.sum, to_fixed_point(log_amount * log_amount)),
        "scores": aggregate_earlier(F.sum, score),
        "swipes_hour_ago": aggregate_earlier(F.sum, one, by=HOUR + 1),
        "scores_hour_ago": aggregate_earlier(F.sum, score, by=HOUR + 1),
    }
