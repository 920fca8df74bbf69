"""Tests for the account graph jobs against brute-force reference implementations."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from paystrata.fraud.accounts import find_device_rings
from paystrata.fraud.round_trips import find_round_trips
from paystrata.fraud.trails import trace_large_transfers
from paystrata.layers.silver import refine_transfers
from paystrata.operators.skew import narrow_to
from paystrata.specs import load_spec
from tests.brute_force import find_connected_components, compute_pagerank
from tests.feeds import make_dataframe, minutes_after, transfer, write_extract
from tests.support import (
    assert_same_rows,
    plan_of,
    collect_records,
    run_duckdb_sql,
    parametrize_queries,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.slow

MINUTES_PER_DAY = 24 * 60


def make_bronze_transfers(*legs):
    """Build transfers from (ID, accounts, minute, amount) tuples, where "ab" means a pays b."""
    return [
        transfer(
            txn_id,
            sender_vpa=src,
            receiver_vpa=dst,
            timestamp=minutes_after(minute).isoformat(),
            amount=amount,
        )
        for txn_id, (src, dst), minute, amount in legs
    ]


def make_silver_transfers(spark, *legs):
    return refine_transfers(
        make_dataframe(spark, "upi_transactions", make_bronze_transfers(*legs))
    )


@parametrize_queries("account_device_rings", "realistic", "awkward", "empty")
def test_rings_match_account_device_connected_components(result, extracts, data):
    edges = [
        [node for node in row.items() if node[1] is not None]
        for row in run_duckdb_sql(load_spec("account_devices"), extracts[data])
    ]
    expected = []
    for ring in find_connected_components(edges):
        accounts = [name for kind, name in ring if kind == "sender_vpa"]
        account_count = len(accounts)
        expected += [
            (account, min(accounts), account_count, len(ring) - account_count)
            for account in accounts
        ]
    assert collect_sorted_tuples(result) == sorted(expected)


def test_null_devices_and_account_device_id_collisions_do_not_link_accounts(spark):
    usage = [("a", None), ("b", None), ("c", "a"), ("d", "a"), ("d", ""), (None, "x")]
    rows = [
        transfer(str(n), sender_vpa=account, device_id=device)
        for n, (account, device) in enumerate(usage)
    ]
    rings_df = find_device_rings(
        refine_transfers(make_dataframe(spark, "upi_transactions", rows))
    )
    assert collect_sorted_tuples(rings_df) == [
        ("a", "a", 1, 0),
        ("b", "b", 1, 0),
        ("c", "c", 2, 2),
        ("d", "c", 2, 2),
    ]


@parametrize_queries("account_flow_rank", "realistic", "awkward")
def test_flow_rank_approximates_converged_pagerank(result, extracts, data):
    weights = {
        (row["sender_vpa"], row["receiver_vpa"]): row["sent"]
        for row in run_duckdb_sql(load_spec("account_flows"), extracts[data])
    }
    actual = collect_sorted_tuples(result)
    ranks = {account: rank for account, rank, _ in actual}
    assert ranks == pytest.approx(compute_pagerank(weights), rel=1e-3)
    payees = [payee for _, payee in weights]
    assert all(
        payer_count == payees.count(account) for account, _, payer_count in actual
    )


@parametrize_queries("account_flow_rank", "empty")
def test_empty_input_returns_no_ranks(result):
    assert result == []


def test_each_trail_hop_is_strictly_later_and_within_one_day(spark):
    transfers_df = make_silver_transfers(
        spark,
        ("origin", "ab", 0, 20_000.0),
        ("at once", "bc", 0, 5.0),
        ("just in time", "bc", MINUTES_PER_DAY, 5.0),
        ("too late", "bd", MINUTES_PER_DAY + 1, 5.0),
        ("back again", "ca", 2 * MINUTES_PER_DAY, 5.0),
    )
    assert collect_sorted_tuples(
        trace_large_transfers(transfers_df), "hops", "txn_id", "origin_txn_id"
    ) == [
        (0, "origin", "origin"),
        (1, "just in time", "origin"),
        (2, "back again", "origin"),
    ]


def test_counts_round_trips_without_enumerating_paths(spark):
    onward_legs = [(f"onward {n}", "bc", 1, 5.0) for n in range(2000)]
    return_legs = [(f"back {n}", "ca", MINUTES_PER_DAY, 5.0) for n in range(2000)]
    excluded_legs = [
        ("late", "ca", MINUTES_PER_DAY + 1, 5.0),
        ("at once", "ba", 0, 5.0),
    ]
    trips_df = find_round_trips(
        make_silver_transfers(
            spark,
            ("start", "ab", 0, 20_000.0),
            *onward_legs,
            *return_legs,
            *excluded_legs,
        )
    )
    assert collect_sorted_tuples(
        trips_df, "txn_id", "direct_trips", "indirect_trips"
    ) == [("start", 0, 4_000_000)]


@pytest.mark.parametrize(
    "busy, quiet", [("bc", "c{}"), ("ca", "{}c")], ids=["second", "third"]
)
def test_hot_edge_is_not_replicated_per_triangle(spark, either_scale, busy, quiet):
    accounts = [chr(0x100 + n) for n in range(300)]
    start_edge, quiet_minute = ("{}b", 1001) if busy == "bc" else ("a{}", 0.5)
    legs = [(f"busy {n}", busy, 1 + n, 5.0) for n in range(1000)]
    legs += [
        (f"start {account}", start_edge.format(account), 0, 20_000.0)
        for account in accounts
    ]
    legs += [
        (f"quiet {account}", quiet.format(account), quiet_minute, 5.0)
        for account in accounts
    ]
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        trips = collect_sorted_tuples(
            find_round_trips(make_silver_transfers(spark, *legs)), "indirect_trips"
        )
    assert trips == [(1000,)] * 300 and max(row_counts) <= 4 * len(legs)


def test_aggregating_hot_edge_transfers_preserves_round_trip_counts(spark, tmp_path):
    rng = random.Random(0)
    edges = ["bc"] * 40 + ["ab", "ca", "db", "cd"]
    legs = [
        (str(n), rng.choice(edges), 120 * rng.randrange(40), 20_000.0)
        for n in range(900)
    ]
    legs = [
        (txn_id, edge, minute, 5.0 if edge == "bc" else amount)
        for txn_id, edge, minute, amount in legs
    ]
    extract_dir = write_extract(
        tmp_path, {"upi_transactions": make_bronze_transfers(*legs)}
    )
    expected = run_duckdb_sql(load_spec("upi_round_trips"), extract_dir)
    assert len(expected) > 20
    assert_same_rows(
        collect_records(find_round_trips(make_silver_transfers(spark, *legs))), expected
    )


def test_trail_hops_prune_unreachable_period_partitions(spark):
    transfers_df = make_silver_transfers(
        spark,
        ("origin", "ab", 0, 20_000.0),
        ("much later", "bc", 9 * MINUTES_PER_DAY, 5.0),
    )
    with patch("paystrata.fraud.trails.narrow_to", wraps=narrow_to) as narrow_to_spy:
        trace_large_transfers(transfers_df)
    candidates_df = narrow_to_spy.call_args_list[0].args[0]
    assert re.search(r"PartitionFilters: \[period.* IN", plan_of(candidates_df))
