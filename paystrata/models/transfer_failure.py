"""Predict the probability that a transfer fails from features available when it starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import HOUR, is_before, period_index, utc_hour
from paystrata.models import classifier
from paystrata.operators.skew import join_lookup
from paystrata.reports.transfers import hourly_counts, is_outage_hour
from paystrata.sources.scratch import materialize_with_metrics

_SHRINKAGE = 8.0


def _features() -> dict[str, Column]:
    return {
        "sender_bank": F.col("sender_bank"),
        "receiver_bank": F.col("receiver_bank"),
        "category": F.col("category"),
        "amount": classifier.log_bucketize("amount_inr"),
        "is_large_txn": F.col("is_large_txn"),
        "hour_of_day": utc_hour("event_timestamp"),
    }


def failure_probabilities(
    transfers_df: DataFrame, cutoff: str, output_dir: str
) -> DataFrame:
    """Train on transfers before ``cutoff`` and score those at or after it.

    Writes ``model`` and ``quality`` under the new directory ``output_dir``. The latter holds the
    holdout metrics of the model and of a baseline that always predicts the historical failure rate.
    """
    features = _features()
    is_train = is_before("event_timestamp", cutoff)
    features_df = transfers_df.filter(F.isnotnull("event_timestamp")).withColumns(
        features
    )
    examples_df, metrics = materialize_with_metrics(
        features_df.select("txn_id", "is_failed", "event_timestamp", *features),
        baseline=F.avg(F.when(is_train, F.col("is_failed").cast("int"))),
    )
    # Flag outages in the training data so their failures are not attributed to the hour of day.
    # Scoring assumes that there is no outage.
    train_df = examples_df.filter(is_train).withColumn(
        "hour", period_index("event_timestamp", HOUR)
    )
    outages_df = hourly_counts(train_df).filter(is_outage_hour())
    outages_df = outages_df.select(
        "sender_bank", "hour", F.lit(True).alias("in_outage")
    )
    train_df = join_lookup(train_df, outages_df, ["sender_bank", "hour"], "left")
    holdout_df = examples_df.filter(~is_train).withColumn(
        "in_outage", F.lit(None).cast("boolean")
    )

    model_path = f"{output_dir}/model"
    classifier.train(
        train_df, "is_failed", [*features, "in_outage"], model_path, _SHRINKAGE
    )
    scored_df = classifier.score(holdout_df, model_path, "failure_probability")
    baseline = F.lit(metrics["baseline"]).cast("double")
    predictors = {"model": F.col("failure_probability"), "baseline": baseline}
    evaluation_df = classifier.evaluate(scored_df, "is_failed", predictors)
    classifier.save_metrics(evaluation_df, f"{output_dir}/quality")
    return scored_df.select(
        "txn_id",
        "is_failed",
        "failure_probability",
        baseline.alias("baseline_probability"),
    )
