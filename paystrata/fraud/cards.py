"""Card-level fraud signals computed from each card's swipe history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.money import to_decimal_amount, is_finite
from paystrata.functions.risk import was_declined
from paystrata.functions.times import DAY, HOUR, MINUTE, SECOND
from paystrata.operators.ordered import (
    OrderSpec,
    Scan,
    aggregate_earlier,
    next_value,
    ordered_scan,
    previous_value,
    compute_with_skew_split,
)

CARD_PRESENT_MODES = ("CHIP", "CONTACTLESS", "SWIPE")

_CHARGE_KEY = ["card_token", "merchant_id", "currency", "amount_usd"]


def _build_swipe_timeline(swipes: DataFrame, *columns: Column | str) -> DataFrame:
    valid_swipes = swipes.dropna(subset=["card_token", "event_time"])
    return valid_swipes.select(
        "event_id", "card_token", F.unix_micros("event_time").alias("at"), *columns
    )


def compute_velocity_features(swipes: DataFrame) -> DataFrame:
    """Compute card velocity over the 10 minutes and 24 hours strictly before each swipe."""
    timeline = _build_swipe_timeline(
        swipes,
        "merchant_id",
        "currency",
        to_decimal_amount("amount_usd").alias("amount"),
        was_declined().cast("int").alias("declined"),
    )

    def diff(end_col: str, start_col: str) -> Column:
        return F.col(end_col) - F.col(start_col)

    return compute_with_skew_split(
        timeline, ["card_token"], _compute_running_totals
    ).select(
        "event_id",
        "card_token",
        F.timestamp_micros("at").alias("event_time"),
        diff("swipes", "swipes_10m_ago").alias("swipes_10m"),
        diff("swipes", "swipes_day_ago").alias("swipes_24h"),
        diff("declines", "declines_day_ago").alias("declines_24h"),
        diff("visits_begun", "visits_over").alias("merchants_24h"),
        diff("spent", "spent_day_ago").cast("double").alias("amount_24h"),
        (diff("at", "last_at") / SECOND).alias("seconds_since_previous"),
    )


def _compute_running_totals(rows: DataFrame, scan: Scan) -> DataFrame:
    """Compute per-card running totals just before each swipe, and 10 minutes and 24 hours earlier.

    Distinct merchant counts also come from running totals. A visit is a session of swipes at one
    merchant with no gap over 24 hours. A 24-hour window overlaps at most one visit per merchant,
    so the count is the visits started before the window ends minus those ended before it starts.
    """
    rows = scan(
        rows,
        OrderSpec(["card_token", "merchant_id"], "at", ["event_id"]),
        there_before=previous_value("at"),
        there_next=next_value("at"),
    )

    def is_visit_boundary(gap: Column) -> Column:
        return (F.isnotnull("merchant_id") & (gap.isNull() | (gap > DAY))).cast("int")

    one, day_offset = F.lit(1), DAY + 1
    return scan(
        rows,
        OrderSpec(["card_token"], "at"),
        last_at=aggregate_earlier(F.max, "at"),
        swipes=aggregate_earlier(F.sum, one),
        swipes_10m_ago=aggregate_earlier(F.sum, one, by=10 * MINUTE + 1),
        swipes_day_ago=aggregate_earlier(F.sum, one, by=day_offset),
        declines=aggregate_earlier(F.sum, "declined"),
        declines_day_ago=aggregate_earlier(F.sum, "declined", by=day_offset),
        spent=aggregate_earlier(F.sum, "amount").with_same("currency"),
        spent_day_ago=aggregate_earlier(F.sum, "amount", by=day_offset).with_same(
            "currency"
        ),
        visits_begun=aggregate_earlier(
            F.sum, is_visit_boundary(F.col("at") - F.col("there_before"))
        ),
        visits_over=aggregate_earlier(
            F.sum, is_visit_boundary(F.col("there_next") - F.col("at")), by=day_offset
        ),
    )


def find_country_hops(swipes: DataFrame, max_gap_micros: int = HOUR) -> DataFrame:
    """Find card-present swipes made shortly after the card's previous one in another country."""
    card_present = swipes.filter(F.col("pos_entry_mode").isin(*CARD_PRESENT_MODES))
    with_previous = ordered_scan(
        _build_swipe_timeline(card_present.filter(F.isnotnull("country")), "country"),
        OrderSpec(["card_token"], "at", ["event_id"]),
        before=previous_value(F.struct("event_id", "country", "at")),
    )
    gap = F.col("at") - F.col("before.at")
    return with_previous.filter(
        (F.col("country") != F.col("before.country")) & (gap <= max_gap_micros)
    ).select(
        "event_id",
        "card_token",
        F.timestamp_micros("at").alias("event_time"),
        "country",
        F.col("before.event_id").alias("previous_event_id"),
        F.col("before.country").alias("previous_country"),
        (gap / SECOND).alias("gap_seconds"),
    )


def find_duplicate_charges(
    swipes: DataFrame, max_gap_micros: int = 2 * MINUTE
) -> DataFrame:
    """Find approved charges repeated in quick succession, linking each to the original charge."""
    charges = _build_swipe_timeline(
        swipes.filter(
            ~was_declined() & is_finite("amount_usd") & F.isnotnull("merchant_id")
        ),
        *_CHARGE_KEY[1:],
    )
    order = OrderSpec(_CHARGE_KEY, "at", ["event_id"])
    is_duplicate = (F.col("at") - F.col("at_before") <= max_gap_micros).eqNullSafe(True)

    def link_duplicates(rows: DataFrame, scan: Scan) -> DataFrame:
        rows = scan(rows, order, at_before=previous_value("at"))
        original_charge = previous_value(
            F.when(~is_duplicate, F.struct("event_id", "at"))
        )
        return scan(rows, order, original=original_charge).filter(is_duplicate)

    return compute_with_skew_split(charges, _CHARGE_KEY, link_duplicates).select(
        "event_id",
        F.col("original.event_id").alias("original_event_id"),
        *_CHARGE_KEY,
        ((F.col("at") - F.col("original.at")) / SECOND).alias("seconds_after"),
    )
