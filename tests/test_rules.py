"""Boundary tests for the business rules, with Spark's ANSI mode on and off."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from paystrata.functions.money import total
from paystrata.functions.times import parse_event_time, utc_date, week_start
from paystrata.layers.silver import mask_swipes, refine_swipes, refine_transfers
from paystrata.schemas import PERSONAL_COLUMNS
from tests.feeds import make_dataframe, minutes_after, swipe, transfer
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("either_mode")


def make_silver_transfers(spark, *rows):
    return refine_transfers(make_dataframe(spark, "upi_transactions", rows))


def make_silver_swipes(spark, *rows, **options):
    return refine_swipes(make_dataframe(spark, "cc_swipes", rows), **options)


def test_filters_use_raw_amount_and_flags_use_rounded_amount(spark):
    amounts = [None, -5.0, 0.999, 1.0, 1.005, 10000.004, 10000.005, math.nan]
    silver_df = make_silver_transfers(
        spark, *[transfer(str(amount), amount=amount) for amount in amounts]
    )
    expected = [
        ("1.0", 1.0, False),
        ("1.005", 1.01, False),
        ("10000.004", 10000.0, False),
        ("10000.005", 10000.01, True),
        ("nan", math.nan, True),
    ]
    columns = "txn_id", "amount_inr", "is_large_txn"
    assert_same_rows(
        collect_records(silver_df), [dict(zip(columns, row)) for row in expected]
    )


def test_string_amount_is_kept_only_if_numeric(spark):
    bronze_df = make_dataframe(
        spark, "upi_transactions", [transfer("250.5"), transfer("Rs 40")]
    )
    silver_df = refine_transfers(bronze_df.withColumn("amount", F.col("txn_id")))
    assert collect_sorted_tuples(silver_df, "amount_inr") == [(250.5,)]


def test_transfer_keys_are_trimmed_and_hashed(spark):
    silver_df = make_silver_transfers(
        spark, *map(transfer, [None, "T1", " T1 ", "T2", "   ", "ACBH5yLs"])
    )
    assert collect_sorted_tuples(silver_df, "txn_id", "txn_hash") == [
        ("", "142593372"),
        ("ACBH5yLs", "-2147483648"),
        ("T1", "1238459898"),
        ("T2", "1316059932"),
    ]


def test_only_plain_spaces_are_trimmed_from_codes(spark):
    statuses = [" failed ", "\tfailed", None, "straße"]
    rows = [
        transfer(str(index), status=status) for index, status in enumerate(statuses)
    ]
    assert collect_sorted_tuples(
        make_silver_transfers(spark, *rows), "txn_id", "status", "is_failed"
    ) == [
        ("0", "FAILED", True),
        ("1", "\tFAILED", False),
        ("2", None, False),
        ("3", "STRASSE", False),
    ]


def test_deduplication_keeps_earliest_ingested_valid_transfer(spark):
    silver_df = make_silver_transfers(
        spark,
        transfer(amount=0.5, _ingestion_timestamp=minutes_after(0)),
        transfer(
            amount=2.0, _ingestion_timestamp=minutes_after(1), timestamp="unreadable"
        ),
        transfer(amount=4.0, _ingestion_timestamp=minutes_after(1)),
        transfer(amount=3.0, _ingestion_timestamp=minutes_after(1)),
        transfer(amount=1.0, _ingestion_timestamp=minutes_after(2)),
    )
    assert collect_sorted_tuples(silver_df, "amount_inr", "_layer") == [(3.0, "silver")]


def test_swipes_are_flagged_and_tiered_independently(spark):
    cases = [
        (0.7499, False, (False, "LOW", "APPROVED")),
        (0.75, False, (True, "MEDIUM", "APPROVED")),
        (0.9, False, (True, "HIGH", "APPROVED")),
        (0.1, True, (True, "LOW", "DECLINED")),
        (None, True, (True, "LOW", "DECLINED")),
        (0.8, None, (True, "MEDIUM", "APPROVED")),
        (None, None, (False, "LOW", "APPROVED")),
        (math.nan, False, (True, "HIGH", "APPROVED")),
    ]
    rows = [
        swipe(str(index), fraud_score=score, is_declined=declined)
        for index, (score, declined, _) in enumerate(cases)
    ]
    derived_columns = "is_fraud_flagged", "fraud_tier", "txn_status"
    actual = collect_sorted_tuples(
        make_silver_swipes(spark, *rows), "event_id", *derived_columns
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def test_high_tier_swipe_below_threshold_is_not_flagged(spark):
    silver_df = make_silver_swipes(spark, swipe(fraud_score=0.92), threshold=0.95)
    assert collect_sorted_tuples(silver_df, "is_fraud_flagged", "fraud_tier") == [
        (False, "HIGH")
    ]


def test_swipes_require_event_id_and_positive_amount(spark):
    rows = swipe(None), swipe("zero", amount=0.0), swipe("E", amount=0.004), swipe(" E")
    assert collect_sorted_tuples(
        make_silver_swipes(spark, *rows), "event_id", "amount_usd"
    ) == [(" E", 10), ("E", 0)]


def test_unknown_columns_pass_through(spark):
    extra_columns = {
        "app.version": F.lit(3),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    transfers_df = refine_transfers(
        make_dataframe(spark, "upi_transactions", [transfer()]).withColumns(
            extra_columns
        )
    )
    swipes_df = refine_swipes(
        make_dataframe(spark, "cc_swipes", [swipe()]).withColumns(extra_columns)
    )
    for silver_df in (transfers_df, swipes_df):
        assert collect_sorted_tuples(silver_df, "`app.version`", "tags.a") == [(3, 1)]


def test_event_times_are_utc_regardless_of_session_time_zone(spark):
    expected = {
        "2024-01-02T01:00:00.123456Z": datetime(2024, 1, 2, 1, 0, 0, 123456),
        "2024-01-02T01:00:00+05:30": datetime(2024, 1, 1, 19, 30),
        "2024-01-02T01:00-0800": datetime(2024, 1, 2, 9),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-02": datetime(2024, 1, 2),
        "1969-12-31 23:59": datetime(1969, 12, 31, 23, 59),
        **dict.fromkeys(
            ["junk", "", "10:15", "2024", "2024-02-30", "2024-01-02T25:00:00"]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    event_time = parse_event_time("text")
    actual = collect_sorted_tuples(
        df.select("text", event_time.alias("time"), utc_date(event_time).alias("day"))
    )
    assert actual == [
        (text, ts, ts and ts.date()) for text, ts in sorted(expected.items())
    ]


def test_weeks_start_on_monday(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, 3, day),) for day in (10, 11, 17)], "day date"
    )
    assert [
        monday.day
        for monday, in collect_sorted_tuples(dates_df.select(week_start("day")))
    ] == [4, 11, 11]


def test_monetary_total_is_exact_and_ignores_non_finite_values(spark):
    amounts = [(0.1,)] * 3 + [(math.nan,), (math.inf,), (None,)]
    rows = spark.createDataFrame(amounts, "amount double")
    totals_df = rows.agg(
        total("amount").alias("all"), total("amount", F.lit(False)).alias("none")
    )
    assert collect_sorted_tuples(totals_df) == [(0.3, 0.0)]


def test_masking_drops_pii_and_keeps_card_keys_consistent(spark):
    tokens = ["tok", "tok", "TOK", None]
    silver_df = make_silver_swipes(
        spark,
        *[swipe(str(index), card_token=token) for index, token in enumerate(tokens)]
    )
    masked_df = mask_swipes(silver_df, "salt")
    first_key, same_card_key, other_card_key, null_token_key = [
        key for _, key in collect_sorted_tuples(masked_df, "event_id", "card_key")
    ]
    assert first_key == same_card_key != other_card_key and null_token_key is None
    assert not set(PERSONAL_COLUMNS) & set(masked_df.columns)
    with pytest.raises(ValueError, match="salt"):
        mask_swipes(silver_df, "")
