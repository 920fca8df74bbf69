"""Consolidate alerts from the card fraud rules into a daily case queue for investigators."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.fraud.cards import find_country_hops, compute_velocity_features
from paystrata.fraud.merchants import find_amount_outliers
from paystrata.functions.times import DAY, utc_date
from paystrata.operators.ordered import (
    OrderSpec,
    aggregate_earlier,
    aggregate_later,
    ordered_scan,
    rows_before,
)
from paystrata.operators.skew import find_hot_keys, salted_join
from paystrata.reports.disputes import with_fraud_label
from paystrata.sources.lake import open_table
from paystrata.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from paystrata.sources.tables import Table

# The velocity rule fires if the card has at least this many swipes in the preceding ten minutes.
BURST_SWIPE_THRESHOLD = 3


def build_rule_alerts(swipes: DataFrame) -> DataFrame:
    """Return one row per ``event_id`` and triggered ``rule``."""
    matches_by_rule = {
        "amount": find_amount_outliers(swipes),
        "country": find_country_hops(swipes),
        "score": swipes.filter(F.col("fraud_tier") != "LOW"),
        "velocity": compute_velocity_features(swipes).filter(
            F.col("swipes_10m") >= BURST_SWIPE_THRESHOLD
        ),
    }
    alert_dfs = [
        df.select("event_id", F.lit(rule).alias("rule"))
        for rule, df in matches_by_rule.items()
    ]
    return reduce(DataFrame.union, alert_dfs)


def compute_case_open_times(alerts: DataFrame, window_micros: int) -> DataFrame:
    """Return the times (``at``) when each card's cases open.

    A case opens at the card's first alert, then at the first alert more than ``window_micros``
    after the previous case opened.

    Uses pointer jumping: each timestamp points to the one that would open the next case. Each
    iteration marks the targets of known open times and doubles the jump distance, so a card with
    n cases takes O(log n) iterations.
    """
    alert_times = ordered_scan(
        alerts.select("card_token", "at").distinct(),
        OrderSpec(["card_token"], "at"),
        before=aggregate_earlier(F.max, "at"),
        jump=aggregate_later(F.min, "at", by=window_micros + 1),
    )
    alert_times = alert_times.select(
        "card_token", "at", "jump", F.isnull("before").alias("opens")
    )
    is_active = F.col("opens") & F.isnotnull("jump")
    join_keys = ["card_token", "jump"]
    while True:
        alert_times, metrics = materialize_with_metrics(
            alert_times, count=F.count("*"), open=F.count_if(is_active)
        )
        if not metrics["open"]:
            return alert_times.filter("opens").select("card_token", "at")
        reached = alert_times.filter(is_active).select(*join_keys, "opens")
        reached = reached.toDF("card_token", "at", "reached")
        jump_targets = alert_times.select("card_token", "at", "jump").toDF(
            *join_keys, "beyond"
        )
        hot_keys = find_hot_keys(alert_times, join_keys, metrics["count"])
        joined = salted_join(alert_times, jump_targets, join_keys, "left", hot_keys)
        alert_times = joined.join(reached, ["card_token", "at"], "left").select(
            "card_token",
            "at",
            F.col("beyond").alias("jump"),
            F.coalesce("reached", "opens").alias("opens"),
        )


@scratch_scope()
def publish_cases(
    swipes: DataFrame, disputes: DataFrame, output_dir: str, window_micros: int = DAY
) -> Table:
    """Overwrite ``fraud_cases`` and ``fraud_case_evidence``, and return the ``fraud_cases`` table.

    A case groups a card's alerted swipes up to ``window_micros`` after the opening swipe.
    Each day's queue is ranked by distinct rule count, then swipe count, both descending.
    """
    spark = swipes.sparkSession
    swipes = materialize(swipes)
    event_rules = (
        build_rule_alerts(swipes)
        .groupBy("event_id")
        .agg(F.collect_set("rule").alias("rules"))
    )
    timeline = swipes.select(
        "event_id", "card_token", F.unix_micros("event_time").alias("at")
    )
    alerts = materialize(
        with_fraud_label(timeline.dropna().join(event_rules, "event_id"), disputes)
    )

    min_event_ids = alerts.groupBy("card_token", "at").agg(
        F.min("event_id").alias("event_id")
    )
    opening_alerts = min_event_ids.join(
        compute_case_open_times(alerts, window_micros), ["card_token", "at"]
    )
    case_starts = opening_alerts.select(
        "event_id", F.struct("at", "event_id").alias("opener")
    )
    case_alerts = ordered_scan(
        alerts.join(case_starts, "event_id", "left"),
        OrderSpec(["card_token"], "at"),
        opened=aggregate_earlier(F.max, "opener", by=0),
    ).withColumn("case_id", F.col("opened.event_id"))
    evidence = case_alerts.select(
        "case_id", "event_id", F.explode("rules").alias("rule")
    )
    open_table(spark, f"{output_dir}/fraud_case_evidence").overwrite(evidence)

    table = open_table(spark, f"{output_dir}/fraud_cases")
    table.overwrite(_build_case_queue(case_alerts))
    return table


def _build_case_queue(case_alerts: DataFrame) -> DataFrame:
    opened_at = F.timestamp_micros("opened.at").alias("opened_at")
    cases = case_alerts.groupBy("case_id", "card_token", opened_at).agg(
        F.count("*").alias("swipe_count"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("rules")))).alias(
            "rules"
        ),
        F.bool_or("is_fraud").alias("confirmed"),
    )
    sort_keys = {
        "day": utc_date("opened_at"),
        "fewer": -F.size("rules"),
        "less": -F.col("swipe_count"),
    }
    queue = ordered_scan(
        cases.withColumns(sort_keys),
        OrderSpec(["day"], "fewer", ["less", "case_id"]),
        ahead=rows_before(),
    )
    ranked_cases = queue.select(
        *cases.columns, (F.col("ahead") + 1).alias("queue_position")
    )
    return ranked_cases.withColumn("rules", F.array_join("rules", ","))
