"""Fraud detection queries over a data extract."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.extracts import Extract
from paystrata.fraud import accounts, cards, cases, merchants, review, transfers
from paystrata.fraud.round_trips import find_round_trips
from paystrata.fraud.trails import trace_large_transfers
from paystrata.sources.scratch import create_scratch_folder


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card velocity features used by fraud rules.

    Returns one row per swipe with a non-null card and timestamp. Features cover the card's swipes
    in the last 10 minutes, and its swipes, declines, merchants and spend in the last 24 hours.
    """
    return cards.compute_velocity_features(Extract(spark, data_dir).swipes())


def card_country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards physically used in two countries within an hour.

    Returns one row per card-present swipe that directly follows one in another country, which
    suggests a cloned card.
    """
    return cards.find_country_hops(Extract(spark, data_dir).swipes())


def card_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges, which deduplication misses because their IDs differ.

    Returns one row per approved swipe with the same card, merchant and amount as one at most two
    minutes earlier.
    """
    return cards.find_duplicate_charges(Extract(spark, data_dir).swipes())


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swipes with unusually high amounts for their merchant category and currency.

    An outlier is more than ten median absolute deviations above the median, in a group of at least
    20 swipes. Medians are used because the outliers themselves would distort a mean.
    """
    return merchants.find_amount_outliers(Extract(spark, data_dir).swipes())


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that are likely sources of leaked card data.

    A merchant qualifies if at least two cards were used there in the week before their first
    reported fraud. Their share of all the merchant's cards distinguishes a leak from high volume.
    """
    extract = Extract(spark, data_dir)
    return merchants.compromised_merchants(
        extract.swipes(), extract.table("card_disputes")
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for fraud threshold tuning, using disputes as labels.

    Returns one row per threshold from 5 to 95 percent, evaluated over approved swipes.
    """
    extract = Extract(spark, data_dir)
    return review.sweep_thresholds(extract.swipes(), extract.table("card_disputes"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 swipes per day and risk tier for manual review.

    Sampling uses a hash of the ID, so it is reproducible. Weights sum to the total swipe count.
    """
    return review.review_sample(Extract(spark, data_dir).swipes())


def upi_retry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match failed transfers to their successful retries.

    A retry has the same accounts and amount and succeeds within 30 minutes. An unmatched failure
    is a lost payment.
    """
    return transfers.retries(Extract(spark, data_dir).transfers("receiver_vpa"))


def upi_split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: payments split up to avoid the large-transfer flag.

    Returns one row per transfer that ends a 24-hour window in which at least three small transfers
    between the same accounts total more than the limit.
    """
    return transfers.find_split_transfers(
        Extract(spark, data_dir).transfers("receiver_vpa")
    )


def upi_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large transfers whose funds may return to the sender within a day.

    Funds return directly or through one intermediary, with each leg later than the previous one.
    Such cycles inflate turnover or hide the source of funds.
    """
    return find_round_trips(Extract(spark, data_dir).transfers("receiver_vpa"))


def large_transfer_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace downstream transfers that may carry funds from large transfers.

    A trail continues whenever the receiver sends any amount within 24 hours. Returns one row per
    transfer on a trail, with its hop count from the nearest large transfer.
    """
    return trace_large_transfers(Extract(spark, data_dir).transfers("receiver_vpa"))


def upi_pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that received a large sum and forwarded nearly the same sum that day.

    Returns one row per account and day. Pass-through accounts are often rented mule accounts.
    """
    return accounts.find_pass_through_days(
        Extract(spark, data_dir).transfers("receiver_vpa")
    )


def account_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of sender accounts linked by shared devices.

    Returns one row per account, with its ring's size and devices. Many accounts on few devices
    suggest a single owner.
    """
    return accounts.find_device_rings(Extract(spark, data_dir).transfers("device_id"))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by the flow of funds toward them across the transfer graph.

    Computes amount-weighted PageRank over non-failed transfers, to within 0.1 percent.
    """
    return accounts.compute_account_pagerank(
        Extract(spark, data_dir).transfers("receiver_vpa")
    )


def card_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily case queue from the amount, country, score and velocity rules.

    Returns one row per card and group of alerted swipes within a day of the first, with the rules
    triggered and whether any swipe was reported as fraud. Each case's swipes are stored with it.
    """
    extract = Extract(spark, data_dir)
    output_dir = create_scratch_folder(spark, "cases")
    return cases.publish_cases(
        extract.swipes(), extract.table("card_disputes"), output_dir
    ).read()
