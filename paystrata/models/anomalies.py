"""Unsupervised per-card anomaly scoring of swipes, independent of the feed's fraud score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.models.history import HABIT_COLUMNS, card_history

# Priors for cards with little history: the log-amount variance, its weight as a pseudo-count
# of swipes, and one day of assumed idle time.
_PRIOR_VARIANCE = 1.0
_PRIOR_SWIPES = 4.0
_PRIOR_IDLE_SECONDS = 86_400


def _habit_surprisal(habit: str) -> Column:
    return F.log((F.col("prior_swipes") + 1) / (F.col(f"same_{habit}") + 1))


def _amount_surprisal() -> Column:
    """Score the amount under a Student's t, whose heavy tails keep an outlier from dominating."""
    n = F.col("priced")
    sum_squares = n * F.col("log_amount_variance") + _PRIOR_SWIPES * _PRIOR_VARIANCE
    deviation = F.col("log_amount") - F.col("usual_log_amount")
    scaled = deviation * deviation * n / (n + 1) / sum_squares
    return (n + _PRIOR_SWIPES + 1) / 2 * F.log1p(scaled)


def _velocity_surprisal() -> Column:
    """Return the surprisal of a gap this short under a Poisson process at the card's usual rate."""
    rate = F.col("prior_swipes") / (F.col("seconds_since_first") + _PRIOR_IDLE_SECONDS)
    # Smooth out sub-minute gaps, which reflect the terminal rather than the cardholder.
    return -F.log(-F.expm1(-rate * (F.col("seconds_since_last") + 60)))


def anomaly_scores(swipes: DataFrame) -> DataFrame:
    """Return each swipe's anomaly score, given its card's earlier swipes, and its top contributor.

    The score is the sum of the surprisals, in nats, for country, entry mode, time of day, amount
    and velocity. A card's first swipe scores 0, and later swipes never change an earlier score.
    """
    components = {habit: _habit_surprisal(habit) for habit in HABIT_COLUMNS}
    components |= {"amount": _amount_surprisal(), "pace": _velocity_surprisal()}
    surprisals = card_history(swipes).select(
        "event_id",
        "card_token",
        "event_time",
        "prior_swipes",
        *[
            F.coalesce(expr, F.lit(0.0)).alias(f"{name}_surprise")
            for name, expr in components.items()
        ],
    )
    surprisal_cols = {name: F.col(f"{name}_surprise") for name in components}
    score = sum(surprisal_cols.values())
    reasons = [
        F.struct(surprisal_cols[name].alias("size"), F.lit(name).alias("name"))
        for name in components
    ]
    return surprisals.withColumns(
        {
            "anomaly_score": score,
            "main_reason": F.when(score > 0, F.greatest(*reasons)["name"]),
        }
    )
