"""Test operators against brute-force references, using both the default and hot-key plans."""

import math
import random
from functools import partial

import numpy
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystrata.operators import ordered
from paystrata.operators.graphs import connected_components, page_rank
from paystrata.operators.quantiles import Histogram
from paystrata.operators.ranking import top_with_totals
from paystrata.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_lookup,
    narrow_to,
    salted_join,
)
from paystrata.session import overriding
from tests.brute_force import find_connected_components, compute_pagerank
from tests.support import LARGE_SCALE_CONF, plan_of, collect_sorted_tuples

KEYS = st.sampled_from(["a", "a", "b", None])
VALUES = st.none() | st.integers(0, 9)
EVENTS_STRATEGY = st.lists(
    st.tuples(KEYS, st.integers(-4, 4), VALUES), min_size=10, max_size=80
)


def brute_force_scan(rows):
    for key, current_position, tiebreaker, value in rows:
        partition_rows = sorted(row[1:] for row in rows if row[0] == key)
        preceding = [
            v
            for *sort_key, v in partition_rows
            if sort_key < [current_position, tiebreaker]
        ]
        following = [
            v
            for *sort_key, v in partition_rows
            if sort_key > [current_position, tiebreaker]
        ]
        non_null = [(position, v) for position, _, v in partition_rows if v is not None]
        yield (
            tiebreaker,
            sum(v for position, v in non_null if position < current_position),
            max(
                (v for position, v in non_null if position <= current_position + 2),
                default=None,
            ),
            min(
                (v for position, v in non_null if position >= current_position),
                default=None,
            ),
            len(preceding),
            len(following),
            next((v for v in reversed(preceding) if v is not None), None),
            following[0] if following else None,
            sum(
                position < current_position and v == value
                for position, _, v in partition_rows
            ),
            sum(v == value for v in following),
        )


@pytest.mark.parametrize(
    "scan",
    [ordered.window_scan, partial(ordered.sliced_scan, 32)],
    ids=["window", "sliced"],
)
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(events=EVENTS_STRATEGY)
def test_scans_match_brute_force(spark, scan, events):
    rows = [
        (key, position, tiebreaker, value)
        for tiebreaker, (key, position, value) in enumerate(events)
    ]
    measures = {
        "sum_so_far": ordered.aggregate_earlier(F.sum, "value"),
        "max_until_soon": ordered.aggregate_earlier(F.max, "value", by=-2),
        "min_from_now": ordered.aggregate_later(F.min, "value", by=0),
        "rows_before": ordered.rows_before(),
        "rows_after": ordered.rows_after(),
        "previous": ordered.previous_value("value"),
        "following": ordered.next_value("value"),
        "alike_so_far": ordered.aggregate_earlier(F.sum, F.lit(1)).with_same("value"),
        "alike_after": ordered.rows_after().with_same("value"),
    }
    input_df = spark.createDataFrame(rows, "key string, at long, tie int, value int")
    actual_df = scan(input_df, ordered.OrderSpec(["key"], "at", ["tie"]), **measures)
    assert collect_sorted_tuples(actual_df, "tie", *measures) == list(
        brute_force_scan(rows)
    )


@pytest.fixture
def skewed(spark):
    """Return a 90,000-row DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(90_000).withColumn("key", key)


def largest_task_share(rows):
    with overriding(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                rows.groupBy(F.spark_partition_id()).count()
            )
        ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_tuples(
        skewed.filter(hot_keys.match(["key"])).select("key").distinct()
    ) == [(0,)]
    assert not find_hot_keys(skewed, ["id"])


def test_split_count_scales_with_key_frequency(spark):
    ids_df = spark.range(3)
    hottest_key_hash, hot_key_hash, _ = [
        key_hash
        for _, key_hash in collect_sorted_tuples(ids_df, "id", F.xxhash64("id"))
    ]
    split_count = HotKeys({hottest_key_hash: 1 / 3, hot_key_hash: 1 / 20_000}).pieces(
        ["id"], tasks=10_000
    )
    assert collect_sorted_tuples(ids_df, "id", split_count) == [
        (0, 32_768),
        (1, 4),
        (2, 1),
    ]


def test_ordered_scan_spreads_hot_key_across_tasks_when_positions_tie(skewed):
    tied_df = skewed.withColumn("at", F.lit(0))
    order_spec = ordered.OrderSpec(["key"], "at", ["id"])
    scanned_df = ordered.ordered_scan(tied_df, order_spec, place=ordered.rows_before())
    correctly_ranked_df = scanned_df.filter(
        (F.col("key") == 0) & (F.col("place") * 3 == F.col("id"))
    )
    assert correctly_ranked_df.count() == 30_000
    assert largest_task_share(correctly_ranked_df) < 0.35


def test_salted_join_spreads_hot_key_across_tasks(spark, skewed):
    with overriding(spark, LARGE_SCALE_CONF):
        joined_df = salted_join(skewed, spark.range(90_000).toDF("key"), ["key"])
        assert joined_df.count() == 90_000
        assert largest_task_share(joined_df) < 0.2


def test_salted_join_spreads_exact_duplicates_across_tasks(spark):
    duplicates_df = spark.range(0, 30_000, 1, 64).select(
        F.floor(F.col("id") / 30_000).alias("key")
    )
    with overriding(spark, LARGE_SCALE_CONF):
        joined_df = salted_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
        assert joined_df.count() == 30_000
        assert largest_task_share(joined_df) < 0.4


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    keys = ["hot"] * 40 + [None] * 30 + ["cold", "unmatched"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    assert collect_sorted_tuples(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_joins_respect_broadcast_limit(spark, skewed):
    lookup_df = spark.range(5).toDF("key")

    def get_plans():
        return map(
            plan_of,
            [
                join_lookup(skewed, lookup_df, ["key"]),
                narrow_to(skewed, lookup_df, ["key"], 5),
            ],
        )

    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert all("BroadcastHashJoin" in plan for plan in get_plans())
    with overriding(spark, LARGE_SCALE_CONF):
        assert not any("Broadcast" in plan for plan in get_plans())


@pytest.mark.usefixtures("either_scale")
def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {"many": [rng.randrange(60) for _ in range(301)], None: [5, 7], "one": [4]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    histogram = Histogram.of(
        spark.createDataFrame(rows, "key string, n int"), ["key"], "n"
    )
    assert set(collect_sorted_tuples(histogram.percentiles(percentiles))) == {
        (
            key,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    }


def test_top_n_rows_include_full_group_totals(spark):
    df = spark.createDataFrame(
        [(None, 3), (None, 1), (None, 2), ("a", 9)], "key string, n int"
    )
    top_df = top_with_totals(df, ["key"], [F.desc("n")], 2, "place", total=F.sum("n"))
    assert collect_sorted_tuples(top_df) == [
        (None, 2, 2, 6),
        (None, 3, 1, 6),
        ("a", 9, 1, 9),
    ]


@pytest.mark.usefixtures("either_scale")
def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1080)]
    edges = [
        *chain,
        *star,
        (2000, 2001),
        (2001, 2000),
        (2001, 2002),
        (2002, 2000),
        (2000, 2000),
    ]
    components = {}
    for node, label in collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        components.setdefault(label, set()).add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_page_rank_is_within_tolerance_with_hubs_sinks_and_cycles(spark):
    weights = {(n, 0): 1.0 for n in range(1, 60)} | {(n, n + 1): 2.5 for n in range(40)}
    weights |= {(5, 100): 0.01, (100, 101): 1.0, (101, 100): 9.0, (7, 200): 3.0}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "source int, target int, weight double")
    ranks = dict(
        collect_sorted_tuples(page_rank(edges_df, tolerance=1e-3), "node", "rank")
    )
    assert ranks == pytest.approx(compute_pagerank(weights), rel=1e-3)
    assert numpy.isclose(sum(ranks.values()), 1)
