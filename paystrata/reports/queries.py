"""Business reports that run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.extracts import Extract
from paystrata.reports import cards, disputes, merchants, payers, sketches, transfers
from paystrata.sources.lake import open_table
from paystrata.sources.scratch import create_scratch_folder


def _write_and_read_back(name: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    table = open_table(spark, f"{create_scratch_folder(spark, 'reports')}/{name}")
    table.overwrite(rows)
    return table.read()


def bank_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfer volume and failure rate for each pair of banks.

    One row per sending and receiving bank, with its share of the sender's transfers. Banks missing
    from the lookup table have a null name.
    """
    extract = Extract(spark, data_dir)
    return transfers.corridors(extract.transfers(), extract.table("banks"))


def bank_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bank's daily and cumulative net inflow.

    Failed and intrabank transfers are excluded, so each day's net flows sum to zero.
    """
    return transfers.net_positions(Extract(spark, data_dir).transfers())


def bank_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages at sending banks from hourly transfer failures.

    An outage hour has at least three failures and a failure rate of at least 50%. One row per
    sequence of consecutive outage hours at a bank.
    """
    return transfers.outage_episodes(Extract(spark, data_dir).transfers())


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily transfer spend per category, with share, 7-day total and week-over-week ratio.

    Failed transfers are excluded. Windows span calendar days, so a day without spend counts as zero.
    """
    return transfers.category_trend(Extract(spark, data_dir).transfers())


def payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for weekly cohorts of accounts and cards.

    A payer's cohort is the week of its first successful payment. Weeks start on Monday.
    """
    return payers.cohort_retention(Extract(spark, data_dir).payments())


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by approved spend per day, sector and currency.

    Each row includes the merchant's share of that market. Categories missing from the lookup table
    map to the ``UNKNOWN`` sector.
    """
    extract = Extract(spark, data_dir)
    return merchants.top_merchants(
        extract.swipes(), extract.table("merchant_categories")
    )


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each merchant's activity, declines, high-risk swipes and disputes.

    One row per merchant, with its latest name. A swipe with multiple disputes counts once.
    """
    extract = Extract(spark, data_dir)
    return merchants.scorecard(extract.swipes(), extract.table("card_disputes"))


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 merchant dimension, with a validity period per version.

    A new version starts whenever the name, category or city differs from the previous swipe, which
    lets reports do point-in-time lookups.
    """
    return _write_and_read_back(
        "merchant_history", merchants.history(Extract(spark, data_dir).swipes())
    )


def dispute_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispute rates by days since swipe, to compare weekly cohorts at the same age.

    One row per weekly cohort of approved swipes and age reached, including ages with no disputes.
    """
    extract = Extract(spark, data_dir)
    return disputes.maturity(extract.swipes(), extract.table("card_disputes"))


def card_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approved card spend by currency, country and city, with subtotals.

    ``level`` distinguishes subtotals from null locations. Distinct card counts are exact at every
    level.
    """
    return cards.spend_rollup(Extract(spark, data_dir).swipes())


def decline_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down decline reasons per card type and entry mode.

    One row per response code with at least one decline, with its share of the segment's declines
    and swipes.
    """
    return cards.decline_reasons(Extract(spark, data_dir).swipes())


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of card network latency per country.

    Percentiles are observed values, not interpolated. Null and negative latencies are excluded.
    """
    return cards.latency_percentiles(Extract(spark, data_dir).swipes())


def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct payers from stored daily sketches.

    The standard error is under 1%, and the sketches can be merged over any date range without
    rescanning payments.
    """
    daily_sketches = sketches.payer_sketches(Extract(spark, data_dir).payments())
    return sketches.active_payers(
        _write_and_read_back("payer_sketches", daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 payment amounts per day, channel and currency.

    The rank error is at most 0.1% of the group's payment count.
    """
    return sketches.amount_quantiles(Extract(spark, data_dir).payments())


def approx_heavy_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter payees by share of each day's transfers.

    Payees with at least 2% are always included, and those under 1% never are.
    """
    return sketches.heavy_hitter_payees(
        Extract(spark, data_dir).transfers("receiver_vpa")
    )
