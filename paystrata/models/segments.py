"""Segment cards by usage with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import was_declined
from paystrata.models.fitting import RUNAWAY_STEPS, require_converged
from paystrata.sources.scratch import materialize_with_metrics


def _share(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def card_segments(
    swipes_df: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Return each card's swipe count, online, declined and risky shares, and k-means segment."""
    usage_df = (
        swipes_df.filter(F.isnotnull("card_token"))
        .groupBy("card_token")
        .agg(
            F.count("*").alias("txn_count"),
            _share(F.col("pos_entry_mode") == "ECOMMERCE").alias("online_share"),
            _share(was_declined()).alias("decline_share"),
            _share(F.col("fraud_tier") != "LOW").alias("risky_share"),
        )
    )
    features = {
        "activity": F.log("txn_count"),
        **{name: F.col(name) for name in usage_df.columns[2:]},
    }
    cards_df, stddevs = materialize_with_metrics(
        usage_df, **{name: F.stddev_pop(feature) for name, feature in features.items()}
    )
    if not any(stddevs.values()):
        return cards_df.withColumn("segment", F.lit(0))
    # Distances are translation invariant, so features need scaling but not centering.
    scaled_features = F.array(
        *[feature / (stddevs[name] or 1.0) for name, feature in features.items()]
    )
    features_df = cards_df.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=RUNAWAY_STEPS, tol=0.01)
    model = kmeans.setPredictionCol("segment").fit(features_df)
    require_converged("k-means", model.summary.numIter)
    return model.transform(features_df).drop("features")
