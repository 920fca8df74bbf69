"""Check physical plans for the pushdown, pruning and parallelism that large tables need."""

import re

import pytest

from paystrata.catalog import QUERIES
from paystrata.extracts import Extract
from paystrata.layers import gold
from paystrata.sources.lake import swipes_table
from tests.feeds import make_dataframe, swipe
from tests.support import plan_of


@pytest.fixture
def extract(spark, extracts):
    return Extract(spark, str(extracts["awkward"]))


def get_plan_operators(plan):
    """Return the operator names in a physical plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_plan_detail(plan, field_name):
    return re.search(rf"^{field_name}: (.*)", plan, re.MULTILINE)[1]


@pytest.mark.parametrize("feed", [Extract.transfers, Extract.swipes])
def test_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    extract, feed
):
    plan = plan_of(feed(extract))
    assert "GreaterThan" in get_plan_detail(plan, "PushedFilters")
    assert get_plan_operators(plan).count("Exchange") == 1
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")


def test_gold_aggregates_prune_unused_columns(extract):
    swipes_schema = get_plan_detail(
        plan_of(gold.build_card_risk_daily(extract.swipes())), "ReadSchema"
    )
    transfers_schema = get_plan_detail(
        plan_of(gold.build_upi_daily(extract.transfers())), "ReadSchema"
    )
    assert "merchant" not in swipes_schema and "cardholder" not in swipes_schema
    assert "note" not in transfers_schema and "vpa" not in transfers_schema


def test_reading_selected_dates_prunes_partitions(spark, lake):
    table = swipes_table(spark, lake.bronze)
    table.append(make_dataframe(spark, "cc_swipes", [swipe()]))
    assert "2024-03-16" in get_plan_detail(
        plan_of(table.read(["2024-03-16", None])), "PartitionFilters"
    )


def test_message_json_is_parsed_once(spark, extract):
    plan = plan_of(QUERIES["flagged_spend_from_messages"](spark, extract.folder))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "bank_net_positions",
        "card_ingest_backlog",
        "card_offset_gaps",
        "card_velocity",
        "category_trend",
        "column_profile",
        "feed_drift",
        "feed_silences",
        "merchant_scorecard",
        "review_sample",
        "table_checks",
        "upi_file_audit",
        "upi_split_transfers",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, extract, name
):
    plan = plan_of(QUERIES[name](spark, extract.folder))
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
