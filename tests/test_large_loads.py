"""Tests that large loads and rewrites shuffle only the rows needed for deduplication or joins."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from paystrata.layers import silver
from paystrata.operators import skew
from paystrata.plans import refine
from paystrata.plans.erasure import erase_cards
from paystrata.plans.retention import archive_expired
from paystrata.session import overriding
from paystrata.sources import parquet
from paystrata.sources.lake import swipes_table
from paystrata.sources.tables import FILE_ROWS_SETTING
from tests.feeds import MARCH_TIMESTAMP, make_dataframe, minutes_after, swipe, transfer
from tests.support import (
    assert_same_rows,
    list_data_files,
    plan_of,
    collect_records,
    collect_sorted_tuples,
)

SWIPES = [swipe(f"E{n}", card_token=f"tok_{n}", offset=n) for n in range(200)]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    thresholds = {skew.HOT_KEY_ROWS_SETTING: "20", skew.BROADCAST_BYTES_SETTING: "128"}
    with overriding(spark, {**thresholds, FILE_ROWS_SETTING: "10"}):
        yield


@contextmanager
def rows_given_to(module, func_name):
    original_func = getattr(module, func_name)
    row_counts = []

    def count_and_call(df, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    with patch.object(module, func_name, count_and_call):
        yield row_counts


def test_load_deduplicates_only_repeated_or_existing_keys(spark, lake):
    initial_rows = [transfer(f"T{n}") for n in range(100)] + [
        transfer(" T1 ", amount=2.0),
        transfer(None),
    ]
    later_metadata = {"_ingestion_timestamp": minutes_after(1), "batch_date": None}
    later_rows = [transfer(f"T{n}", **later_metadata) for n in (*range(98, 200), 150)]
    with rows_given_to(silver, "dedupe_by_key") as dedupe_input_counts:
        for rows in (initial_rows, initial_rows + later_rows):
            bronze_df = make_dataframe(spark, "upi_transactions", rows).coalesce(2)
            assert (
                refine.load_transfers(bronze_df, lake.silver, now=MARCH_TIMESTAMP)
                == 100
            )
    expected_df = silver.refine_transfers(bronze_df, now=MARCH_TIMESTAMP)
    assert_same_rows(
        collect_records(lake.tables()["silver_upi"].read()),
        collect_records(expected_df),
    )
    assert max(dedupe_input_counts) < 10


def test_archiving_joins_only_rows_that_may_be_retained(spark, lake):
    tables = lake.tables()
    archive_path = f"{lake.root}/archive"
    tables["bronze_upi"].append(make_dataframe(spark, "upi_transactions", []))
    tables["bronze_cards"].append(make_dataframe(spark, "cc_swipes", SWIPES))
    refine.load_swipes(make_dataframe(spark, "cc_swipes", SWIPES[10:]), lake.silver)
    with rows_given_to(skew, "salted_join") as join_input_counts:
        report = archive_expired(lake, archive_path, "2024-03-17")
    assert collect_sorted_tuples(report) == [("CARD", "2024-03-16", 200, 190, 10, 10)]
    assert collect_sorted_tuples(tables["bronze_cards"].read(), "offset") == list(
        zip(range(10))
    )
    assert collect_sorted_tuples(
        swipes_table(spark, archive_path).read(), "offset"
    ) == list(zip(range(10, 200)))
    assert max(join_input_counts) < 30


def test_repartitions_by_date_when_dates_are_spread_across_tasks(spark, lake):
    df = spark.range(0, 40, 1, 4).withColumn(
        "batch_date", (F.col("id") % 5).cast("string")
    )
    table = lake.tables()["bronze_upi"]
    assert table.fed_by(df).append(df) == 40 and len(list_data_files(table.path)) == 5
    assert not table.fed_by(df.withColumn("batch_date", F.lit("0"))).gathers_days


def test_erasure_shuffles_only_rows_of_candidate_cards(spark, lake):
    bronze = lake.tables()["bronze_cards"]
    bronze.append(
        make_dataframe(
            spark, "cc_swipes", [*SWIPES, swipe(card_token=None, offset=200)]
        )
    )
    with (
        rows_given_to(skew, "salted_join") as join_input_counts,
        patch.object(parquet, "observed", wraps=parquet.observed) as write_spy,
    ):
        erase_cards(lake, make_dataframe(spark, "cc_swipes", SWIPES[:10]))
    expected = [(n, None if n < 10 else "Test Holder") for n in range(201)]
    assert collect_sorted_tuples(bronze.read(), "offset", "cardholder_name") == expected
    assert max(join_input_counts) < 30
    assert "Exchange" not in plan_of(write_spy.call_args.args[0])
