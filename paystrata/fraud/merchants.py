"""Fraud signals that compare swipes across cards within a merchant or merchant category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import to_decimal_amount, safe_divide
from paystrata.functions.times import DAY, micros_between
from paystrata.operators.quantiles import Histogram
from paystrata.operators.skew import join_lookup, salted_join
from paystrata.reports.disputes import with_fraud_label
from paystrata.sources.scratch import materialize


def find_amount_outliers(
    swipes: DataFrame, mad_threshold: int = 10, min_swipes: int = 20
) -> DataFrame:
    """Find high-amount outliers per MCC and currency using the median absolute deviation (MAD)."""
    valid_swipes = swipes.filter(F.isnotnull(to_decimal_amount("amount_usd")))
    market_key = F.struct("mcc", "currency").alias("market")
    amounts = materialize(valid_swipes.select("event_id", "amount_usd", market_key))
    diff_from_median = to_decimal_amount("amount_usd") - F.col("median")

    histogram = Histogram.of(amounts, ["market"], "amount_usd")
    medians = histogram.percentiles({"median": 50}, F.sum("occurrences").alias("size"))
    medians = medians.filter(F.col("size") >= min_swipes).withColumn(
        "median", to_decimal_amount("median")
    )
    abs_deviations = join_lookup(amounts, medians, ["market"]).withColumn(
        "distance", F.abs(diff_from_median)
    )
    deviation_histogram = Histogram.of(abs_deviations, ["market", "median"], "distance")
    baselines = deviation_histogram.percentiles({"deviation": 50}).filter(
        F.col("deviation") > 0
    )

    with_baseline = join_lookup(amounts, baselines, ["market"])
    return with_baseline.filter(
        diff_from_median > mad_threshold * F.col("deviation")
    ).select(
        "event_id",
        "market.*",
        "amount_usd",
        F.col("median").cast("double").alias("median_amount"),
        F.col("deviation").cast("double").alias("median_deviation"),
        safe_divide(diff_from_median, "deviation").alias("deviations"),
    )


def compromised_merchants(
    swipes: DataFrame,
    disputes: DataFrame,
    lookback_micros: int = 7 * DAY,
    min_cards: int = 2,
) -> DataFrame:
    """Find merchants where multiple cards were used shortly before their first reported fraud."""
    labelled_swipes = with_fraud_label(
        swipes.dropna(subset=["card_token", "event_time"]), disputes
    )
    card_events = materialize(
        labelled_swipes.select("card_token", "merchant_id", "event_time", "is_fraud")
    )
    fraud_by_card = card_events.filter("is_fraud").groupBy("card_token")
    first_fraud_times = fraud_by_card.agg(F.min("event_time").alias("first_fraud"))
    merchant_swipes = card_events.filter(F.isnotnull("merchant_id")).drop("is_fraud")
    micros_to_fraud = micros_between("event_time", "first_fraud")
    card_exposure = (
        salted_join(merchant_swipes, first_fraud_times, ["card_token"], "left")
        .groupBy("merchant_id", "card_token")
        .agg(F.bool_or(micros_to_fraud.between(1, lookback_micros)).alias("is_exposed"))
    )
    merchant_exposure = card_exposure.groupBy("merchant_id").agg(
        F.count_if("is_exposed").alias("exposed_cards"), F.count("*").alias("all_cards")
    )
    flagged_merchants = merchant_exposure.filter(F.col("exposed_cards") >= min_cards)
    return flagged_merchants.withColumn(
        "exposed_share", safe_divide("exposed_cards", "all_cards")
    )
