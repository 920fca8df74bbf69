"""Payer acquisition and retention, computed from ``layers.gold.payments``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.times import utc_date, week_start


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute weekly payer retention, with cohorts based on the first successful payment."""
    successful = payments.filter(~F.col("unsuccessful")).dropna(
        subset=["payer", "event_time"]
    )
    # Each payer's set is bounded by the number of weeks, regardless of payment volume.
    weeks = F.collect_set(week_start(utc_date("event_time"))).alias("weeks")
    payers = successful.groupBy("channel", "payer").agg(weeks)
    weekly_activity = payers.select(
        "channel",
        F.array_min("weeks").alias("cohort_week"),
        F.explode("weeks").alias("week"),
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = weekly_activity.groupBy("channel", "cohort_week", weeks_since)
    cohort_size = F.max("active_payers").over(
        Window.partitionBy("channel", "cohort_week")
    )
    return cohorts.agg(F.count("*").alias("active_payers")).withColumns(
        {
            "cohort_size": cohort_size,
            "retention": safe_divide("active_payers", cohort_size),
        }
    )
