"""Calibrate the feed's fraud score against reported fraud."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.risk import was_declined
from paystrata.reports.disputes import with_fraud_label
from paystrata.sources.scratch import materialize_with_count


def calibrate(swipes: DataFrame, disputes: DataFrame) -> DataFrame:
    """Fit an isotonic regression to the fraud rate of approved swipes per 0.001 score bucket."""
    scored = swipes.filter(~was_declined() & F.col("fraud_score").between(0, 1))
    score_bucket = (
        (F.col("fraud_score").cast("decimal(4,3)") * 1000)
        .cast("int")
        .alias("score_milli")
    )
    groups = with_fraud_label(scored, disputes).groupBy(score_bucket)
    counts, num_buckets = materialize_with_count(
        groups.agg(
            F.count("*").alias("swipe_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    if not num_buckets:
        return counts.withColumn("fraud_probability", F.lit(None).cast("double"))
    fraud_rates = counts.withColumns(
        {
            "score": F.col("score_milli").cast("double"),
            "rate": safe_divide("fraud_count", "swipe_count"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="swipe_count",
        predictionCol="fraud_probability",
    )
    return regression.fit(fraud_rates).transform(fraud_rates).drop("score", "rate")
