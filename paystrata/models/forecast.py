"""Forecast next week's hourly transfer counts per bank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import safe_divide
from paystrata.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    period_start,
    parse_utc_time,
)
from paystrata.reports.transfers import hourly_counts
from paystrata.sources.scratch import materialize, materialize_with_metrics

_HOURS_PER_WEEK = 7 * 24
_WEIGHT_TYPE = "decimal(17,16)"

# Transfer count above which a bank's own history for an hour of the week outweighs the pooled prior.
_CREDIBLE_COUNT = 200.0


def _with_weights(hourly_df: DataFrame, half_life: float) -> DataFrame:
    """Add the per-transfer ``weight`` and share of observed ``weeks`` to rows before the cutoff.

    Weekly weights decay exponentially with age. They also scale with volume, so that isolated
    transfers dated before the feed started are not mistaken for low-volume weeks.
    """
    history_by_week = hourly_df.filter(F.col("week") < 0).groupBy("week")
    weekly_df = history_by_week.agg(
        F.sum("txn_count").alias("volume"), F.min("ahead").alias("first")
    )
    weekly_df, metrics = materialize_with_metrics(
        weekly_df, most=F.max("volume"), first=F.min("first")
    )
    weight = (
        F.col("volume")
        / (metrics["most"] or 1)
        * F.pow(0.5, (-1 - F.col("week")) / half_life)
    )
    coverage = F.least(
        F.col("week")
        + 1
        - min(metrics["first"] or 0, -_HOURS_PER_WEEK) / _HOURS_PER_WEEK,
        F.lit(1.0),
    )
    # Use decimal weights so that sums do not depend on row order.
    weights_df = weekly_df.select(
        "week",
        weight.cast(_WEIGHT_TYPE).alias("weight"),
        (weight * coverage / F.col("volume")).cast(_WEIGHT_TYPE).alias("weeks"),
    )
    return hourly_df.join(weights_df, "week", "left")


def forecast_volume(
    transfers_df: DataFrame, cutoff: str, half_life: float = 8.0
) -> DataFrame:
    """Return forecast and actual hourly counts per bank for the week starting at ``cutoff``.

    The forecast uses all earlier hours, with weights that halve every ``half_life`` weeks. Most
    banks have too few transfers per hour to estimate their own seasonality. Each bank's weekly
    volume is therefore distributed using the day-of-week and hour-of-day seasonality of all banks,
    then adjusted toward its own history by credibility weighting (a Gamma-Poisson estimate).
    """
    cutoff_hour = int(parse_utc_time(cutoff).timestamp()) * SECOND // HOUR
    hour_offset = F.col("hour") - cutoff_hour
    hour_of_week = F.col("slot")

    def count_transfers(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("txn_count"))), F.lit(0))

    def sum_weighted_counts(
        condition: Column | bool = True, weight_col: str = "weight"
    ) -> Column:
        weighted_count = F.when(
            F.lit(condition), F.col("txn_count") * F.col(weight_col)
        )
        return F.coalesce(F.sum(weighted_count).cast("double"), F.lit(0.0))

    weekday = F.floor(hour_of_week / 24)
    hour_of_day = hour_of_week % 24
    time_cols = {
        "ahead": hour_offset,
        "week": floor_div(hour_offset, _HOURS_PER_WEEK),
        "slot": F.pmod(hour_offset, F.lit(_HOURS_PER_WEEK)),
    }
    hourly_df, pooled_metrics = materialize_with_metrics(
        _with_weights(
            materialize(hourly_counts(transfers_df).withColumns(time_cols)), half_life
        ),
        by_weekday=F.array(*[sum_weighted_counts(weekday == n) for n in range(7)]),
        by_hour=F.array(*[sum_weighted_counts(hour_of_day == n) for n in range(24)]),
        weeks=sum_weighted_counts(weight_col="weeks"),
    )
    pooled_total = sum(pooled_metrics["by_hour"]) or 1.0
    effective_weeks = pooled_metrics["weeks"] or 1.0

    def get_seasonal_share(counts: list[float], index: Column) -> Column:
        return F.lit([count / pooled_total for count in counts])[index.cast("int")]

    bank_totals_df = (
        hourly_df.filter(hour_offset < 0)
        .groupBy("sender_bank")
        .agg(sum_weighted_counts().alias("sent"))
    )
    slot_counts_df = hourly_df.groupBy("sender_bank", "slot").agg(
        count_transfers(hour_offset.between(0, _HOURS_PER_WEEK - 1)).alias(
            "actual_count"
        ),
        count_transfers(hour_offset.between(-_HOURS_PER_WEEK, -1)).alias(
            "last_week_count"
        ),
        sum_weighted_counts().alias("observed"),
    )
    grid_df = bank_totals_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1).cast("long")))
    )
    expected = F.col("sent") * get_seasonal_share(pooled_metrics["by_weekday"], weekday)
    expected *= get_seasonal_share(pooled_metrics["by_hour"], hour_of_day)
    bank_adjustment = safe_divide(
        F.col("observed") + _CREDIBLE_COUNT, expected + _CREDIBLE_COUNT
    )
    filled_df = grid_df.join(slot_counts_df, ["sender_bank", "slot"], "left").fillna(0)
    return filled_df.select(
        "sender_bank",
        period_start(hour_of_week + cutoff_hour, HOUR).alias("hour_start"),
        "actual_count",
        "last_week_count",
        (expected * bank_adjustment / effective_weeks).alias("forecast_count"),
    )
