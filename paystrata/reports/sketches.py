"""Approximate dashboard metrics. Tasks build small sketches, and only the sketches are merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.money import is_finite
from paystrata.functions.times import utc_date

# 2^14 buckets take 16 kB and give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch has a count error of at most 3.5 / size of the total; here, under 0.2%.
_TRACKED_PAYEES = 2000


def payer_sketches(payments: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of payers per channel and day, for storage."""
    valid = payments.dropna(subset=["payer", "event_time"])
    # Hash the payer first because the sketch ignores empty strings.
    payer_sketch = F.hll_sketch_agg(F.xxhash64("payer"), _HLL_LOG_BUCKETS)
    by_day = valid.groupBy("channel", utc_date("event_time").alias("event_date"))
    return by_day.agg(F.count("*").alias("txn_count"), payer_sketch.alias("payers"))


def active_payers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct payers per day and over a trailing window, using only the sketches."""
    date_window = Window.partitionBy("channel").orderBy(F.unix_date("event_date"))
    rolling_sketch = F.hll_union_agg("payers").over(
        date_window.rangeBetween(1 - window_days, 0)
    )
    sketch_cols = {
        "payers_1d": F.col("payers"),
        f"payers_{window_days}d": rolling_sketch,
    }
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(sketch) for name, sketch in sketch_cols.items()}
    ).drop("payers")


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the finite amounts per day, channel and currency."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    finite = payments.filter(is_finite("amount"))
    summary = finite.groupBy(
        utc_date("event_time").alias("event_date"), "channel", "currency"
    ).agg(
        F.count("*").alias("txn_count"),
        F.percentile_approx(
            "amount", list(quantiles.values()), _QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_cols = {
        name: F.col("found")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("found")


def heavy_hitter_payees(transfers: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return payees estimated to receive at least ``min_share`` of a batch date's transfers."""
    k = F.lit(int(2 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("receiver_vpa"), k, F.lit(_TRACKED_PAYEES)
    )
    by_day = transfers.filter(F.isnotnull("receiver_vpa")).groupBy("batch_date")
    payees = by_day.agg(top_k.alias("top"), F.count("*").alias("day_transfers")).select(
        "batch_date",
        F.inline("top").alias("receiver_vpa", "estimated_count"),
        "day_transfers",
    )
    return payees.filter(F.col("estimated_count") >= min_share * F.col("day_transfers"))
