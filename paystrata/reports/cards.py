"""Reports on card spend, declines and latency, from silver swipes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import to_decimal_amount, safe_divide, total
from paystrata.functions.risk import was_declined
from paystrata.operators.quantiles import Histogram


def spend_rollup(swipes: DataFrame) -> DataFrame:
    """Roll up approved spend and distinct cards by currency, country and city (no grand total)."""
    keys = ["currency", "country", "city"]
    approved = swipes.filter(~was_declined()).withColumn(
        "spent", to_decimal_amount("amount_usd")
    )
    level = F.lit(["city", "country", "currency"])[
        F.grouping("city") + F.grouping("country")
    ]
    rollup = approved.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.count("*").alias("txn_count"),
        F.count_distinct("card_token").alias("card_count"),
        total("spent").alias("total_amount"),
        total("spent", where="is_fraud_flagged").alias("flagged_amount"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def decline_reasons(swipes: DataFrame) -> DataFrame:
    """Break down declined swipes by issuer response code, per card type and entry mode."""
    segment_keys = ["card_type", "pos_entry_mode"]
    response_counts = swipes.groupBy(*segment_keys, "response_code").agg(
        F.count_if(was_declined()).alias("declined_count"), F.count("*").alias("swipes")
    )
    window = Window.partitionBy(*segment_keys)
    shares = response_counts.withColumns(
        {
            "segment_swipes": F.sum("swipes").over(window),
            "share_of_declines": safe_divide(
                "declined_count", F.sum("declined_count").over(window)
            ),
            "share_of_swipes": safe_divide(
                "declined_count", F.sum("swipes").over(window)
            ),
        }
    )
    return shares.filter(F.col("declined_count") > 0).drop("swipes")


def latency_percentiles(swipes: DataFrame) -> DataFrame:
    """Compute exact network latency percentiles per day and country."""
    latency_col = "network_latency_ms"
    swipe_count = F.sum("occurrences")
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    histogram = Histogram.of(
        swipes.filter(F.col(latency_col) >= 0), ["event_date", "country"], latency_col
    )
    summary = histogram.percentiles(
        percentiles,
        swipe_count.alias("swipe_count"),
        safe_divide(
            F.sum(F.col(latency_col) * F.col("occurrences")), swipe_count
        ).alias("mean_ms"),
    )
    return summary.select(
        "event_date", "country", "swipe_count", *percentiles, "mean_ms"
    )
