"""Train, score and evaluate a logistic regression model on categorical features."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column
from paystrata.functions.money import is_finite, safe_divide
from paystrata.models.fitting import RUNAWAY_STEPS, require_converged
from paystrata.operators.ordered import OrderSpec, rows_before, window_scan
from paystrata.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**13
_TOLERANCE = 1e-6
_PROBABILITY_EPSILON = 1e-9
_SCORE_BINS = 10_000


def bucketize(value: ColumnOrName, width: float = 1.0) -> Column:
    """Return the value's equal-width bucket index, or null if the value is null or not finite."""
    return F.when(is_finite(value), F.floor(column(value) / width))


def log_bucketize(value: ColumnOrName, width: float = 1.0) -> Column:
    """Apply ``bucketize`` to ``log1p(value)``."""
    return bucketize(F.log1p(value), width)


def train(
    train_df: DataFrame,
    label_col: str,
    features: Sequence[str],
    path: str,
    l2_penalty: float,
) -> None:
    """Fit a logistic regression model and save it to ``path``, which must not exist.

    Feature hashing avoids building a vocabulary and handles unseen values. Identical examples are
    aggregated into weighted rows, so the optimizer iterates over distinct examples only.
    ``l2_penalty`` is divided by the example count, so regularization weakens as the data grows.
    Training runs until the loss converges.
    """
    feature_cols = list(features)
    labeled_df = train_df.select(
        F.col(label_col).cast("double").alias("label"), *feature_cols
    )
    # Add one example with null features per class so the fit is defined on single-class data.
    prior_df = labeled_df.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label")
    )
    weighted_df = (
        labeled_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(labeled_df.columns)
        .count()
    )
    weighted_df, metrics = materialize_with_metrics(
        weighted_df, examples=F.sum("count")
    )
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / metrics["examples"],
        standardization=False,
        tol=_TOLERANCE,
        maxIter=RUNAWAY_STEPS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_df)
    require_converged("the logistic model", model.stages[-1].summary.totalIterations)
    model.save(path)


def score(rows: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability, clipped to lie strictly between 0 and 1."""
    scored_df = PipelineModel.load(path).transform(rows)
    return scored_df.select(
        *rows.columns,
        _clip_probability(vector_to_array("probability")[1]).alias(output_col),
    )


def _clip_probability(probability: Column) -> Column:
    return F.greatest(
        F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
        F.lit(_PROBABILITY_EPSILON),
    )


def evaluate(
    rows: DataFrame, label_col: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute each predictor's mean log loss and ROC AUC (on scores rounded to four decimals)."""
    predictions = [
        F.struct(
            F.lit(name).alias("predictor"), _clip_probability(probability).alias("p")
        )
        for name, probability in predictors.items()
    ]
    is_positive, p = F.col(label_col), F.col("p")
    bins_df = (
        rows.select(label_col, F.inline(F.array(*predictions)))
        .groupBy("predictor", F.round(p * _SCORE_BINS).alias("step"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.sum(-F.log(F.when(is_positive, p).otherwise(1 - p))).alias("loss"),
        )
    )
    ranked_df = window_scan(
        bins_df, OrderSpec(["predictor"], "step"), below=rows_before(F.col("negatives"))
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(F.col("positives") * (F.col("below") + F.col("negatives") / 2))
    return ranked_df.groupBy("predictor").agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        safe_divide(safe_divide(u_statistic, positives), negatives).alias("roc_area"),
        safe_divide(F.sum("loss"), positives + negatives).alias("log_loss"),
    )


def save_metrics(metrics_df: DataFrame, path: str) -> None:
    """Write the output of ``evaluate`` (one row per predictor) to Parquet and log it."""
    metrics_df.write.parquet(path)
    for row in (
        metrics_df.sparkSession.read.schema(metrics_df.schema).parquet(path).collect()
    ):
        log.info("held-out quality: %s", row.asDict())
