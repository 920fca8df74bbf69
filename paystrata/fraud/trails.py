"""Trace funds from large transfers downstream through any number of accounts."""

from itertools import count

from pyspark.sql import DataFrame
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
    Scan,
    aggregate_earlier,
    aggregate_later,
    ordered_scan,
    window_scan,
)
from paystrata.operators.skew import narrow_to
from paystrata.sources.scratch import (
    materialize_partitioned,
    materialize_with_count,
    observed,
    create_scratch_folder,
)

_ACCOUNT_PERIOD_KEY = ["account", "period"]


def trace_large_transfers(transfers: DataFrame, window_micros: int = DAY) -> DataFrame:
    """Return each transfer reachable from a large transfer, with its minimum hop count and origin.

    On a trail, each transfer is sent by the receiver of the previous one, strictly later and
    within ``window_micros``. Uses breadth-first search with one pass per hop.
    """
    spark = transfers.sparkSession
    timeline = build_transfer_timeline(
        transfers.filter(is_money_movement()), "is_large_txn"
    )
    timeline, row_count = materialize_with_count(
        timeline.withColumn("period", floor_div("at", window_micros))
    )
    scan_fn = ordered_scan if has_skewed_accounts(timeline, row_count) else window_scan
    candidates = materialize_partitioned(
        timeline.filter(~F.col("is_large_txn")), "period"
    )

    scratch_dir = create_scratch_folder(spark, "trails")
    frontier = timeline.filter("is_large_txn").withColumn("origin", F.col("txn_id"))
    for hops in count():
        frontier = frontier.select(
            "txn_id", *ACCOUNT_PAIR_KEY, "at", "period", "origin"
        )
        frontier, observation = observed(
            frontier, rows=F.count("*"), periods=F.collect_set("period")
        )
        frontier.write.parquet(f"{scratch_dir}/hops={hops}")
        reached = spark.read.schema(f"{frontier.schema.toDDL()}, hops int").parquet(
            scratch_dir
        )
        if not (row_count := observation.get["rows"]):
            break
        window_events = _build_window_events(
            reached.filter(F.col("hops") == hops), window_micros
        )
        # Prune partitions to the periods the frontier can reach, and shuffle only its accounts.
        periods = observation.get["periods"]
        period_filter = F.col("period").isin(
            {*periods, *[period + 1 for period in periods]}
        )
        hop_candidates, visited = (
            narrow_to(
                df.withColumn("account", F.col("sender_vpa")),
                window_events,
                _ACCOUNT_PERIOD_KEY,
                2 * row_count,
            )
            for df in (
                candidates.filter(period_filter),
                reached.filter(period_filter & (F.col("hops") > 0)),
            )
        )
        frontier = _find_next_hops(
            hop_candidates.join(visited, "txn_id", "left_anti"), window_events, scan_fn
        )
    return reached.select(
        "txn_id",
        *ACCOUNT_PAIR_KEY,
        F.timestamp_micros("at").alias("event_timestamp"),
        "hops",
        F.col("origin").alias("origin_txn_id"),
    )


def _build_window_events(frontier: DataFrame, window_micros: int) -> DataFrame:
    """Emit two events per transfer: the start and expiry of the receiver's tracing window."""
    step = F.col("step")
    return frontier.withColumn("step", F.explode(F.lit([0, 1]))).select(
        F.col("receiver_vpa").alias("account"),
        (F.col("period") + step).alias("period"),
        (F.col("at") + step * window_micros).alias("at"),
        F.when(step == 0, F.col("origin")).alias("arrives"),
        F.when(step == 1, F.col("origin")).alias("expires"),
    )


def _find_next_hops(
    candidates: DataFrame, window_events: DataFrame, scan_fn: Scan
) -> DataFrame:
    """Return candidates sent during an open tracing window, each with the lowest matching origin.

    A window lasts exactly one period, so it is open if it started earlier in the candidate's
    period or expires later in it. This avoids joining incoming transfers to outgoing ones.
    """
    scanned = scan_fn(
        candidates.unionByName(window_events, allowMissingColumns=True),
        OrderSpec(_ACCOUNT_PERIOD_KEY, "at"),
        arrived=aggregate_earlier(F.min, "arrives"),
        unexpired=aggregate_later(F.min, "expires", by=0),
    )
    with_origin = scanned.withColumn("origin", F.least("arrived", "unexpired"))
    return with_origin.dropna(subset=["txn_id", "origin"])
