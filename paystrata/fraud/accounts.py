"""Account-level fraud signals from the shared-device and money transfer graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.fraud.transfers import (
    ACCOUNT_PAIR_KEY,
    is_money_movement,
    build_transfer_timeline,
)
from paystrata.functions.money import to_decimal_amount, is_finite, safe_divide
from paystrata.functions.risk import LARGE_TRANSFER
from paystrata.functions.times import utc_date
from paystrata.operators.graphs import connected_components, page_rank
from paystrata.operators.ordered import OrderSpec, aggregate_earlier, ordered_scan
from paystrata.operators.skew import salted_join
from paystrata.sources.scratch import materialize


def find_device_rings(transfers: DataFrame) -> DataFrame:
    """Assign each sender to a ring: a connected component of accounts linked by shared devices."""
    account_devices = transfers.select(
        F.col("sender_vpa").alias("account"), "device_id"
    )
    account_devices = materialize(
        account_devices.filter(F.isnotnull("account")).distinct()
    )
    with_device = account_devices.filter(F.isnotnull("device_id"))
    # Linking a device's accounts to one representative gives the same components as all pairs.
    owners = with_device.groupBy("device_id").agg(F.min("account").alias("owner"))
    edges = salted_join(with_device, owners, ["device_id"]).select("account", "owner")
    components = connected_components(edges.toDF("a", "b")).toDF("account", "component")

    device_counts = account_devices.select("account", F.lit(0).alias("devices")).union(
        owners.select("owner", F.lit(1))
    )
    members = materialize(
        device_counts.groupBy("account")
        .agg(F.sum("devices").alias("devices"))
        .join(components, "account", "left")
        .withColumn("component", F.coalesce("component", "account"))
    )
    rings = members.groupBy("component").agg(
        F.min("account").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("devices").alias("ring_devices"),
    )
    return salted_join(members, rings, ["component"]).drop("component", "devices")


def compute_account_pagerank(
    transfers: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each account's amount-weighted PageRank and distinct payer count."""
    valid_transfers = transfers.filter(
        is_money_movement() & is_finite("amount_inr") & (F.col("amount_inr") > 0)
    )
    edges = (
        valid_transfers.groupBy(*ACCOUNT_PAIR_KEY)
        .agg(F.sum("amount_inr"))
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, damping, tolerance).toDF(
        "account", "flow_rank", "payer_count"
    )


def find_pass_through_days(
    transfers: DataFrame,
    inflow_threshold: int = LARGE_TRANSFER,
    margin_percent: int = 10,
) -> DataFrame:
    """Find days when an account received a large sum and forwarded about as much (money muling).

    Outflow counts as forwarded only to the extent that strictly earlier same-day inflow covers it.
    The uncovered amount is the largest deficit in the day's running balance.
    """
    timeline = build_transfer_timeline(
        transfers.filter(is_money_movement() & is_finite("amount_inr")),
        utc_date("event_timestamp").alias("event_date"),
        to_decimal_amount("amount_inr").alias("amount"),
    )
    is_sender = F.col("side") == 0
    amount = F.col("amount")
    ledger_entries = timeline.select(
        "*", F.posexplode(F.array(*ACCOUNT_PAIR_KEY)).alias("side", "account")
    ).select(
        "account",
        "event_date",
        "at",
        F.when(~is_sender, F.col("sender_vpa")).alias("payer"),
        F.when(is_sender, F.col("receiver_vpa")).alias("payee"),
        F.when(~is_sender, amount).alias("inflow"),
        F.when(is_sender, amount).alias("outflow"),
    )
    running_totals = ordered_scan(
        ledger_entries,
        OrderSpec(["account", "event_date"], "at"),
        taken_in=aggregate_earlier(F.sum, "inflow"),
        given_out=aggregate_earlier(F.sum, "outflow", by=0),
    )
    daily_totals = running_totals.groupBy("account", "event_date").agg(
        F.count_distinct("payer").alias("payer_count"),
        F.count_distinct("payee").alias("payee_count"),
        F.sum("inflow").alias("received"),
        F.sum("outflow").alias("sent"),
        F.max(F.greatest(F.col("given_out") - F.col("taken_in"), F.lit(0))).alias(
            "uncovered"
        ),
    )
    received, sent = F.col("received"), F.col("sent")
    forwarded = sent - F.col("uncovered")
    margin = margin_percent * received
    is_balanced = (100 * (received - forwarded) <= margin) & (
        100 * (sent - received) <= margin
    )
    return daily_totals.filter((received > inflow_threshold) & is_balanced).select(
        "account",
        "event_date",
        "payer_count",
        "payee_count",
        received.cast("double").alias("received_amount"),
        sent.cast("double").alias("sent_amount"),
        safe_divide(forwarded, received).alias("forwarded_share"),
    )
