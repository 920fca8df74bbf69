"""Detect large transfers whose funds may return to the sender, directly or via an intermediary.

Transfer sequences are counted without being enumerated. Triangles are found in the account graph,
and the transfers along each triangle are combined using running sums. A skewed edge shared by many
triangles is not replicated to each; they look up values in a single running count for that edge.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.fraud.transfers import (
    ACCOUNT_PAIR_KEY,
    has_skewed_accounts,
    is_money_movement,
    build_transfer_timeline,
)
from paystrata.functions.times import DAY, floor_div
from paystrata.operators.ordered import (
    OrderSpec,
    aggregate_earlier,
    aggregate_later,
    ordered_scan,
)
from paystrata.operators.skew import HotKeys, salted_join
from paystrata.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A round trip starts with a transfer from a to b in some period, and may return via c.
_START_KEY = ["a", "b", "period"]
_TRIANGLE_KEY = [*_START_KEY, "c"]
_LEG_JOIN_KEYS = {"second": ["b", "c", "period"], "third": ["c", "a", "period"]}

_JoinFn = Callable[..., DataFrame]


def find_round_trips(transfers: DataFrame, window_micros: int = DAY) -> DataFrame:
    """Return large transfers that have round trips, with trip counts and the first return time."""
    timeline = build_transfer_timeline(
        transfers.filter(is_money_movement()), "is_large_txn"
    )
    timeline, row_count = materialize_with_count(
        timeline.withColumn("period", floor_div("at", window_micros))
    )
    join_fn = (
        salted_join
        if has_skewed_accounts(timeline, row_count)
        else partial(salted_join, hot=HotKeys())
    )
    first_legs = timeline.filter("is_large_txn").withColumnsRenamed(
        dict(zip(ACCOUNT_PAIR_KEY, "ab"))
    )
    # A transfer can belong to a round trip that started in the same period or the previous one.
    periods = F.explode(F.array("period", F.col("period") - 1))
    legs = timeline.select(*ACCOUNT_PAIR_KEY, periods, "at")

    direct_legs = legs.toDF("b", "a", "period", "at")
    direct_legs = join_fn(
        direct_legs, first_legs.select(*_START_KEY).distinct(), _START_KEY, "left_semi"
    )
    indirect_legs = _build_indirect_legs(first_legs, legs, window_micros, join_fn)
    return_legs = direct_legs.withColumns({"direct": F.lit(1), "ends_at": F.col("at")})
    return_legs = return_legs.unionByName(indirect_legs, allowMissingColumns=True)
    # Count return paths that end by the deadline, minus those starting at or before the first leg.
    running_counts = ordered_scan(
        first_legs.unionByName(return_legs, allowMissingColumns=True),
        OrderSpec(_START_KEY, "at"),
        direct_in_time=aggregate_earlier(F.sum, "direct", by=-window_micros),
        direct_too_soon=aggregate_earlier(F.sum, "direct", by=0),
        ended_in_time=aggregate_earlier(F.sum, "trips_ending", by=-window_micros),
        left_too_soon=aggregate_earlier(F.sum, "trips_leaving", by=0),
        first_end=aggregate_later(F.min, "ends_at"),
    )
    trips = running_counts.filter(F.isnotnull("txn_id")).select(
        "txn_id",
        F.col("a").alias("sender_vpa"),
        F.col("b").alias("receiver_vpa"),
        (F.col("direct_in_time") - F.col("direct_too_soon")).alias("direct_trips"),
        (F.col("ended_in_time") - F.col("left_too_soon")).alias("indirect_trips"),
        F.timestamp_micros("first_end").alias("first_return_at"),
    )
    return trips.filter(F.col("direct_trips") + F.col("indirect_trips") > 0)


def _find_triangles(
    first_legs: DataFrame, legs: DataFrame, join_fn: _JoinFn
) -> DataFrame:
    """Find the triangles a -> b -> c -> a for each first leg, with transfer counts per edge.

    The search expands from whichever of a and b has the lower degree, so a hub's neighbors are
    only enumerated when the other account has at least as many.
    """
    edges = materialize(legs.groupBy(legs.columns[:-1]).count())
    out_edges, in_edges = (
        edges.toDF(*edge_key, f"{role}s") for role, edge_key in _LEG_JOIN_KEYS.items()
    )
    pairs = first_legs.groupBy(*_START_KEY).agg(F.count("*").alias("starts"))
    for account_col, account_edges in (("b", out_edges), ("a", in_edges)):
        degrees = account_edges.groupBy(account_col, "period").agg(
            F.count("*").alias(f"{account_col}_partners")
        )
        pairs = join_fn(pairs, degrees, [account_col, "period"])
    pairs = materialize(pairs)

    def close_triangles(
        seed_pairs: DataFrame,
        account_col: str,
        adjacent_edges: DataFrame,
        closing_edges: DataFrame,
    ) -> DataFrame:
        paths = join_fn(
            seed_pairs.select(*_START_KEY, "starts"),
            adjacent_edges,
            [account_col, "period"],
        )
        return paths.join(closing_edges, closing_edges.columns[:-1])

    expand_from_b = F.col("b_partners") <= F.col("a_partners")
    return close_triangles(
        pairs.filter(expand_from_b), "b", out_edges, in_edges
    ).unionByName(
        close_triangles(pairs.filter(~expand_from_b), "a", in_edges, out_edges)
    )


def _is_skewed_leg(role: str) -> Column:
    """Check whether a leg holds more than 75% of its triangle's transfers."""
    return 4 * F.col(f"{role}s") > 3 * (
        F.col("starts") + F.col("seconds") + F.col("thirds")
    )


def _aggregate_skewed_transfers(transfers: DataFrame, probes: DataFrame) -> DataFrame:
    """Aggregate a skewed edge's transfers into one weighted row per triangle and probe interval.

    A probe is a timestamp that a triangle compares the edge's transfers against. Transfers between
    consecutive probes all compare the same way, so the earliest can represent the whole interval.
    """
    edge_key = ["role", "sender", "receiver", "period"]
    probed_transfers = transfers.join(
        probes.select(*edge_key).distinct(), edge_key[1:]
    ).withColumn("one", F.lit(1))
    probe_results = ordered_scan(
        probed_transfers.unionByName(probes, allowMissingColumns=True),
        OrderSpec(edge_key, "at"),
        remaining=aggregate_later(F.sum, "one"),
        next_at=aggregate_later(F.min, F.col("one") * F.col("at")),
    )
    probe_results = probe_results.filter(F.isnull("one") & (F.col("remaining") > 0))
    interval_starts = probe_results.select(
        *_TRIANGLE_KEY, "role", F.col("next_at").alias("at"), "remaining"
    )
    next_remaining = aggregate_later(F.max, "remaining")
    running_counts = ordered_scan(
        interval_starts.distinct(),
        OrderSpec(_TRIANGLE_KEY, "at"),
        beyond=next_remaining,
    )
    weight = F.col("remaining") - F.coalesce("beyond", F.lit(0))
    weight_cols = [
        F.when(F.col("role") == role, weight).alias(role) for role in _LEG_JOIN_KEYS
    ]
    return running_counts.select(*_TRIANGLE_KEY, "at", *weight_cols)


def _build_weighted_legs(
    first_legs: DataFrame, legs: DataFrame, window_micros: int, join_fn: _JoinFn
) -> DataFrame:
    """Return transfer counts for the ``second`` and ``third`` legs by triangle and time ``at``."""
    triangles, metrics = materialize_with_metrics(
        _find_triangles(first_legs, legs, join_fn),
        busy=F.count_if(_is_skewed_leg("second") | _is_skewed_leg("third")),
    )

    def replicate_leg(role: str) -> DataFrame:
        leg_transfers = join_fn(
            legs.toDF(*_LEG_JOIN_KEYS[role], "at"),
            triangles.filter(~_is_skewed_leg(role)),
            _LEG_JOIN_KEYS[role],
        )
        return leg_transfers.withColumn(role, F.lit(1))

    unskewed_legs = replicate_leg("second").unionByName(
        replicate_leg("third"), allowMissingColumns=True
    )
    if not metrics["busy"]:
        return unskewed_legs.select(*_TRIANGLE_KEY, "at", *_LEG_JOIN_KEYS)

    def build_probes(df: DataFrame, role: str, offset_micros: int) -> DataFrame:
        sender, receiver, _ = _LEG_JOIN_KEYS[role]
        probe_cols = F.lit(role), sender, receiver, F.col("at") + offset_micros
        leg_probes = df.filter(_is_skewed_leg(role)).select(*_TRIANGLE_KEY, *probe_cols)
        return leg_probes.toDF(*_TRIANGLE_KEY, "role", "sender", "receiver", "at")

    # The second leg must follow the first and precede the third, which must be within the window.
    unskewed_legs = materialize(unskewed_legs)
    skewed_triangles = triangles.filter(
        _is_skewed_leg("second") | _is_skewed_leg("third")
    )
    triangle_starts = join_fn(
        first_legs.select(*_START_KEY, "at"), skewed_triangles, _START_KEY
    )
    probes = [
        build_probes(triangle_starts, "second", 0),
        build_probes(unskewed_legs, "second", -1),
        build_probes(unskewed_legs, "third", 0),
        build_probes(triangle_starts, "third", window_micros),
    ]
    transfers = legs.toDF("sender", "receiver", "period", "at")
    aggregated_legs = _aggregate_skewed_transfers(
        transfers, reduce(DataFrame.union, probes)
    )
    return unskewed_legs.select(aggregated_legs.columns).union(aggregated_legs)


def _build_indirect_legs(
    first_legs: DataFrame, legs: DataFrame, window_micros: int, join_fn: _JoinFn
) -> DataFrame:
    """Return all second and third legs, with the number of return paths each starts or ends."""
    running_counts = ordered_scan(
        _build_weighted_legs(first_legs, legs, window_micros, join_fn),
        OrderSpec(_TRIANGLE_KEY, "at"),
        seconds_before=aggregate_earlier(F.sum, "second"),
        seconds_long_before=aggregate_earlier(F.sum, "second", by=window_micros),
        thirds_after=aggregate_later(F.sum, "third"),
        thirds_long_after=aggregate_later(F.sum, "third", by=window_micros),
        next_third=aggregate_later(F.min, F.when(F.isnotnull("third"), F.col("at"))),
    )
    second_weight = F.col("second")
    third_weight = F.col("third")
    return running_counts.select(
        *_START_KEY,
        "at",
        (second_weight * (F.col("thirds_after") - F.col("thirds_long_after"))).alias(
            "trips_leaving"
        ),
        (third_weight * (F.col("seconds_before") - F.col("seconds_long_before"))).alias(
            "trips_ending"
        ),
        F.when(F.isnotnull(second_weight), F.col("next_third")).alias("ends_at"),
    )
