"""Reports on banks and spending categories, from silver transfers.

Each report aggregates first, so window functions run over days, hours or banks rather than
individual transfers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import decimal_sum, safe_divide, total
from paystrata.functions.times import HOUR, period_index, period_start, utc_date

OUTAGE_MIN_FAILURES = 3


def _successful_transfers(transfers: DataFrame) -> DataFrame:
    successful = transfers.filter(~F.col("is_failed") & F.isnotnull("event_timestamp"))
    return successful.withColumn("event_date", utc_date("event_timestamp"))


def corridors(transfers: DataFrame, banks: DataFrame) -> DataFrame:
    """Compute volume and failure rate for each pair of sending and receiving banks."""
    pairs = transfers.groupBy("sender_bank", "receiver_bank").agg(
        F.count("*").alias("txn_count"),
        F.count_if("is_failed").alias("failed_count"),
        total("amount_inr", where=~F.col("is_failed")).alias("moved_amount"),
    )
    for side in ("sender", "receiver"):
        bank_names = banks.select("bank_code", "bank_name").toDF(
            f"{side}_bank", f"{side}_name"
        )
        pairs = pairs.join(bank_names, f"{side}_bank", "left")
    sender_txn_count = F.sum("txn_count").over(Window.partitionBy("sender_bank"))
    return pairs.select(
        "sender_bank",
        "receiver_bank",
        "sender_name",
        "receiver_name",
        "txn_count",
        "failed_count",
        safe_divide("failed_count", "txn_count").alias("failure_rate"),
        "moved_amount",
        safe_divide("txn_count", sender_txn_count).alias("sender_share"),
    )


def net_positions(transfers: DataFrame) -> DataFrame:
    """Compute each bank's daily and cumulative net inflow from other banks."""
    interbank = _successful_transfers(transfers).filter(
        F.col("sender_bank") != F.col("receiver_bank")
    )
    sides = F.posexplode(F.array("sender_bank", "receiver_bank")).alias("side", "bank")
    legs = interbank.select(sides, "event_date", "amount_inr")
    daily = legs.groupBy("bank", "event_date").agg(
        decimal_sum("amount_inr", where=F.col("side") == 0).alias("sent"),
        decimal_sum("amount_inr", where=F.col("side") == 1).alias("received"),
    )
    net = F.col("received") - F.col("sent")
    amounts = {
        "sent_amount": F.col("sent"),
        "received_amount": F.col("received"),
        "net_amount": net,
        "running_net": F.sum(net).over(
            Window.partitionBy("bank").orderBy("event_date")
        ),
    }
    amount_cols = [
        amount.cast("double").alias(name) for name, amount in amounts.items()
    ]
    return daily.select("bank", "event_date", *amount_cols)


def hourly_counts(transfers: DataFrame) -> DataFrame:
    """Count transfers and failures per sending bank and ``hour`` (hours since the Unix epoch)."""
    valid = transfers.dropna(subset=["sender_bank", "event_timestamp"])
    return valid.groupBy(
        "sender_bank", period_index("event_timestamp", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("txn_count"), F.count_if("is_failed").alias("failed_count")
    )


def is_outage_hour(min_failures: int = OUTAGE_MIN_FAILURES) -> Column:
    """Match ``hourly_counts`` rows with at least ``min_failures`` and a failure rate >= 50%."""
    failed_count = F.col("failed_count")
    return (failed_count >= min_failures) & (2 * failed_count >= F.col("txn_count"))


def outage_episodes(
    transfers: DataFrame, min_failures: int = OUTAGE_MIN_FAILURES
) -> DataFrame:
    """Group each bank's consecutive outage hours into episodes."""
    outage_hours = hourly_counts(transfers).filter(is_outage_hour(min_failures))
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_num = F.row_number().over(Window.partitionBy("sender_bank").orderBy("hour"))
    by_episode = outage_hours.withColumn("episode", F.col("hour") - row_num).groupBy(
        "sender_bank", "episode"
    )
    episodes = by_episode.agg(
        period_start(F.min("hour"), HOUR).alias("started_at"),
        period_start(F.max("hour") + 1, HOUR).alias("ended_at"),
        F.count("*").cast("int").alias("hours"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("failed_count").alias("failed_count"),
    )
    return episodes.drop("episode").withColumn(
        "failure_rate", safe_divide("failed_count", "txn_count")
    )


def category_trend(transfers: DataFrame) -> DataFrame:
    """Compute daily spend per category, with daily share, 7-day total and week-over-week ratio."""
    grouped = _successful_transfers(transfers).groupBy("category", "event_date")
    daily = grouped.agg(
        F.count("*").alias("txn_count"), decimal_sum("amount_inr").alias("spent")
    )
    date_window = Window.partitionBy("category").orderBy(F.unix_date("event_date"))
    spend_sum = F.sum("spent")
    return daily.select(
        "category",
        "event_date",
        "txn_count",
        F.col("spent").cast("double").alias("total_amount"),
        safe_divide("spent", spend_sum.over(Window.partitionBy("event_date"))).alias(
            "day_share"
        ),
        spend_sum.over(date_window.rangeBetween(-6, 0))
        .cast("double")
        .alias("amount_7d"),
        safe_divide("spent", spend_sum.over(date_window.rangeBetween(-7, -7))).alias(
            "week_ratio"
        ),
    )
