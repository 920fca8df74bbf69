"""Cardholder dispute labels and dispute rates for swipes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.risk import was_declined
from paystrata.functions.times import (
    DAY,
    floor_div,
    micros_between,
    utc_date,
    week_start,
)
from paystrata.layers.bronze import INGESTED_AT
from paystrata.sources.scratch import materialize


def fraud_reports(disputes: DataFrame) -> DataFrame:
    """Return the disputes whose reason is fraud."""
    return disputes.filter(F.col("reason") == "FRAUD")


def with_first_dispute(
    swipes: DataFrame, disputes: DataFrame, output_col: str
) -> DataFrame:
    """Add each swipe's earliest dispute time, or null. Multiple disputes do not duplicate rows."""
    first_disputes = disputes.groupBy("event_id").agg(
        F.min("opened_at").alias(output_col)
    )
    return swipes.join(first_disputes, "event_id", "left")


def with_dispute_flag(
    swipes: DataFrame, disputes: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each swipe was disputed."""
    return with_first_dispute(swipes, disputes, output_col).withColumn(
        output_col, F.isnotnull(output_col)
    )


def with_fraud_label(swipes: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add ``is_fraud``: whether the cardholder reported the swipe as fraud."""
    return with_dispute_flag(swipes, fraud_reports(disputes), "is_fraud")


def maturity(swipes: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute cumulative dispute rates for weekly cohorts of approved swipes by days since swipe.

    Recent cohorts have had less time to accrue disputes, so cohorts are compared at the same age.
    Each has a row for every age its first swipe had reached as of the latest swipe ingestion or
    dispute. A row is ``is_final`` once all swipes in the cohort are past that age. A dispute dated
    before its swipe counts on day 0.
    """
    approved = swipes.filter(~was_declined() & F.isnotnull("event_time"))
    lag_days = floor_div(micros_between("event_time", "disputed_at"), DAY)
    lag_buckets = with_first_dispute(approved, disputes, "disputed_at").groupBy(
        week_start(utc_date("event_time")).alias("swipe_week"),
        F.when(lag_days < 0, 0).otherwise(lag_days).cast("int").alias("days_after"),
    )
    time_bounds = F.min("event_time").alias("first"), F.max("event_time").alias("last")
    lag_buckets = lag_buckets.agg(
        F.count("*").alias("swipes"), *time_bounds, F.max(INGESTED_AT).alias("seen_at")
    )
    lag_buckets = materialize(lag_buckets)
    timestamps = lag_buckets.select("seen_at").union(disputes.select("opened_at"))
    as_of = F.lit(timestamps.agg(F.max(F.unix_micros("seen_at"))).first()[0]).cast(
        "long"
    )

    def age_in_days(swiped_at: Column) -> Column:
        return F.greatest(
            floor_div(as_of - F.unix_micros(swiped_at), DAY), F.lit(0)
        ).cast("int")

    cohorts = lag_buckets.groupBy("swipe_week").agg(
        F.sum("swipes").alias("week_swipes"),
        age_in_days(F.min("first")).alias("oldest"),
        age_in_days(F.max("last")).alias("youngest"),
    )
    age_spine = cohorts.withColumn(
        "days_after", F.explode(F.sequence(F.lit(0), "oldest"))
    )
    newly_disputed = F.coalesce("swipes", F.lit(0))
    running_total = F.sum(newly_disputed).over(
        Window.partitionBy("swipe_week").orderBy("days_after")
    )
    return age_spine.join(lag_buckets, ["swipe_week", "days_after"], "left").select(
        "swipe_week",
        "days_after",
        newly_disputed.alias("newly_disputed"),
        running_total.alias("disputed_so_far"),
        "week_swipes",
        safe_divide(running_total, "week_swipes").alias("dispute_rate"),
        (F.col("days_after") < F.col("youngest")).alias("is_final"),
    )
