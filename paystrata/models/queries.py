"""Machine learning jobs that run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.extracts import Extract
from paystrata.models import segments
from paystrata.models.anomalies import anomaly_scores
from paystrata.models.calibration import calibrate
from paystrata.models.card_fraud import fraud_probabilities
from paystrata.models.forecast import forecast_volume
from paystrata.models.transfer_failure import failure_probabilities
from paystrata.sources.scratch import create_scratch_folder

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = "2024-03-25"


def card_fraud_model(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Return the predicted fraud probability and true label of each held-out approved swipe.

    The model is trained only on swipes and disputes before ``cutoff``. Its features come from the
    swipe itself and the card's history.
    """
    extract = Extract(spark, data_dir)
    output_dir = create_scratch_folder(spark, "model")
    return fraud_probabilities(
        extract.swipes(), extract.table("card_disputes"), cutoff, output_dir
    )


def upi_failure_model(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each held-out transfer.

    The model is trained on the banks, category, amount and hour of transfers before ``cutoff``.
    The historical failure rate is included as a baseline.
    """
    transfers_df = Extract(spark, data_dir).transfers()
    return failure_probabilities(
        transfers_df, cutoff, create_scratch_folder(spark, "model")
    )


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the feed's fraud score against the observed fraud rate.

    Returns one row per 0.001 of the score. The fit is monotonically non-decreasing, so it can
    replace the raw score in any rule.
    """
    extract = Extract(spark, data_dir)
    return calibrate(extract.swipes(), extract.table("card_disputes"))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four usage segments.

    Returns one row per card, clustered by swipe count and online, declined and risky shares.
    """
    return segments.card_segments(Extract(spark, data_dir).swipes())


def bank_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Return each bank's forecast and actual transfer counts for every hour of the held-out week.

    Intended for capacity planning. The count for the same hour of the previous week is included
    as a baseline.
    """
    return forecast_volume(Extract(spark, data_dir).transfers(), cutoff)


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each swipe is for its card.

    Returns one row per swipe, with a score and its main contributing factor. The method is
    unsupervised, so it can surface unreported fraud.
    """
    return anomaly_scores(Extract(spark, data_dir).swipes())
