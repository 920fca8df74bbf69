"""Fraud probability model for approved swipes, trained on dispute labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.times import DAY, is_before, micros_between, parse_utc_time
from paystrata.models import classifier
from paystrata.models.classifier import bucketize, log_bucketize
from paystrata.models.history import card_history, feed_score
from paystrata.reports.disputes import fraud_reports, with_first_dispute
from paystrata.sources.scratch import materialize

_SHRINKAGE = 2.0

# Most disputes are opened within this many days of the swipe.
_REPORTING_LAG_DAYS = 7


def _features(cutoff: str) -> dict[str, Column]:
    age_days = F.floor(
        micros_between("event_time", F.lit(parse_utc_time(cutoff))) / DAY
    )
    within_reporting_lag = is_before("event_time", cutoff) & (
        age_days < _REPORTING_LAG_DAYS
    )
    return {
        "score": bucketize("fraud_score", 0.1),
        "entry_mode": F.col("pos_entry_mode"),
        "category": F.col("mcc"),
        "time": F.col("time_of_day"),
        "amount": bucketize("log_amount", 0.6),
        "amount_for_card": bucketize(F.col("log_amount") - F.col("usual_log_amount")),
        "country_for_card": bucketize(safe_divide("same_country", "prior_swipes"), 0.2),
        "pause": log_bucketize("seconds_since_last"),
        "recent_swipes": log_bucketize("recent_swipes", 0.5),
        "recent_score": bucketize("recent_score", 0.2),
        # Most fraud just before the cutoff has not been reported yet. This feature absorbs the
        # label delay bias during training and is null for every scored swipe.
        "unreported_for": F.when(within_reporting_lag, age_days),
    }


def fraud_probabilities(
    swipes: DataFrame, disputes: DataFrame, cutoff: str, folder: str
) -> DataFrame:
    """Train on the data available as of ``cutoff`` and score the swipes at or after it.

    Writes the model to ``model`` under ``folder``, which must be new. Evaluation metrics on the
    scored swipes, for both the model and the feed's own score, are written to ``quality``.
    """
    features = _features(cutoff)
    approved = card_history(swipes.filter(F.isnotnull("event_time"))).filter(
        ~F.col("declined")
    )
    examples = materialize(
        with_first_dispute(approved, fraud_reports(disputes), "reported_at").select(
            "event_id",
            "fraud_score",
            is_before("event_time", cutoff).alias("is_past"),
            is_before("reported_at", cutoff).eqNullSafe(True).alias("was_reported"),
            F.isnotnull("reported_at").alias("is_fraud"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    model_path = f"{folder}/model"
    classifier.train(
        examples.filter("is_past"),
        "was_reported",
        list(features),
        model_path,
        _SHRINKAGE,
    )
    scored = classifier.score(
        examples.filter(~F.col("is_past")), model_path, "fraud_probability"
    )
    predictors = {"model": F.col("fraud_probability"), "feed_score": feed_score()}
    metrics = classifier.evaluate(scored, "is_fraud", predictors)
    classifier.save_metrics(metrics, f"{folder}/quality")
    return scored.select("event_id", "is_fraud", "fraud_probability")
