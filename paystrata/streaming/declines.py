"""Streaming monitors for consecutive declines and for approvals that follow a decline."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from paystrata.functions.times import MINUTE, SECOND, micros_between, period_index
from paystrata.layers.bronze import ARRIVAL_ORDER, MESSAGE_KEY
from paystrata.operators.ordered import OrderSpec, ordered_scan, rows_after, rows_before
from paystrata.operators.ranking import top_with_totals
from paystrata.sources.lake import checkpoint_folder
from paystrata.sources.scratch import materialize
from paystrata.streaming.arrivals import is_timely
from paystrata.streaming.monitor import Monitor
from paystrata.streaming.relay import BatchStagingArea
from paystrata.streaming.runner import Batch, Trigger, run_batches

_STREAK_INPUT_SCHEMA = """card_token string, arrival long, partition int, offset long, event_id string,
    merchant_id string, declined boolean, restarts boolean"""
_STREAK_STATE_SCHEMA = """card_tokens array<string>, declines array<int>, first_event_ids array<string>,
    started_at array<long>"""
_STREAK_ALERT_SCHEMA = """event_id string, card_token string, merchant_id string, alerted_at long,
    first_event_id string, started_at long"""


@dataclass(frozen=True)
class DeclineStreaks(Monitor):
    """Emit one alert when a card reaches ``length`` consecutive declines, in arrival order.

    A single task holds each card's state, so an upstream query that can split hot keys prefilters
    each batch to the relevant swipes: a few per alert and a few at each batch boundary.

    Python UDF call overhead far exceeds the work per card, so cards are hashed into ``buckets``,
    each with one call and one state entry for its active streaks. The number of buckets must not
    change between runs that share a checkpoint.
    """

    length: int = 3
    buckets: int = 1024

    name = "decline_streaks"
    keys = ("event_id",)
    dated_by = "alerted_at"

    def _watch(self, trigger: Trigger) -> StreamingQuery:
        checkpoint = checkpoint_folder(self.root, "streak_steps")
        staging_area = BatchStagingArea(
            self.spark, f"{checkpoint}/steps", _STREAK_INPUT_SCHEMA
        )

        def prefilter_batch(batch: Batch) -> None:
            staging_area.publish(self._steps(batch.rows), batch.id)

        run_batches(self.swipes.relay.stream(), prefilter_batch, checkpoint, trigger)
        bucket = F.pmod(F.xxhash64("card_token"), F.lit(self.buckets))
        by_bucket = staging_area.stream().withColumn("bucket", bucket).groupBy("bucket")
        alerts_df = by_bucket.applyInPandasWithState(
            _make_streak_state_func(self.length),
            _STREAK_ALERT_SCHEMA,
            _STREAK_STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in ("alerted_at", "started_at")
        }
        return self._store(alerts_df.withColumns(timestamp_cols), trigger)

    def _steps(self, swipes_df: DataFrame) -> DataFrame:
        """The first declines of runs that are long or touch an end, and a closing approval."""
        is_approved = ~F.col("declined")
        arrivals_df = swipes_df.withColumn("arrival", F.unix_micros("kafka_timestamp"))
        sequenced_df = ordered_scan(
            arrivals_df.where(F.isnotnull("card_token")),
            OrderSpec(["card_token"], "arrival", MESSAGE_KEY),
            run=rows_before(is_approved),
            runs_left=rows_after(is_approved),
            swipes_left=rows_after(),
        )
        sequenced_df = materialize(sequenced_df)
        streak_keys = ["card_token", "run"]
        first_declines_df = top_with_totals(
            sequenced_df.where("declined"),
            streak_keys,
            ARRIVAL_ORDER,
            self.length,
            "place",
            size=F.count("*"),
        )
        first_declines_df = first_declines_df.where(
            (F.col("size") >= self.length) | (F.least("run", "runs_left") == 0)
        )
        event_cols = (
            "card_token",
            "arrival",
            *MESSAGE_KEY,
            "event_id",
            "merchant_id",
            "declined",
        )
        resets_streak = ((F.col("place") == 1) & (F.col("run") > 0)).alias("restarts")
        final_approvals_df = sequenced_df.where(
            is_approved & (F.col("swipes_left") == 0)
        )
        return first_declines_df.select(*event_cols, resets_streak).union(
            final_approvals_df.select(*event_cols, F.lit(True))
        )


def _make_streak_state_func(
    streak_length: int,
) -> Callable[..., Iterator[pd.DataFrame]]:
    input_cols, alert_cols = (
        StructType.fromDDL(ddl).names
        for ddl in (_STREAK_INPUT_SCHEMA, _STREAK_ALERT_SCHEMA)
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def update_streaks(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        active_streaks = (
            {card: streak for card, *streak in zip(*state.get)} if state.exists else {}
        )
        events = (
            event for pdf in pdf_iter for event in pdf[input_cols].to_numpy().tolist()
        )
        alerts = []
        for (
            card,
            arrival,
            _,
            _,
            event_id,
            merchant_id,
            declined,
            resets_streak,
        ) in sorted(events):
            decline_count, *first_decline = active_streaks.pop(card, (0,))
            decline_count = (
                int(declined)
                if resets_streak
                else min(decline_count, streak_length) + 1
            )
            if decline_count == 1:
                first_decline = event_id, arrival
            if decline_count == streak_length:
                alerts.append((event_id, card, merchant_id, arrival, *first_decline))
            if decline_count:
                active_streaks[card] = decline_count, *first_decline
        if active_streaks:
            state.update(
                (list(active_streaks), *map(list, zip(*active_streaks.values())))
            )
        else:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=alert_cols)

    return update_streaks


@dataclass(frozen=True)
class DeclineRecoveries(Monitor):
    """Match declines to approvals for the same card and merchant in the next ``within`` microseconds.

    Uses a stream-stream left outer join. Approvals are keyed by time bucket and salted over
    ``salts`` values, and each decline is replicated to every join key that could match it. A match
    is written in the batch that completes it. An unmatched decline is written with a null approval
    once the watermark has expired all of its replicas.
    """

    within: int = 10 * MINUTE
    salts: int = 8

    name = "decline_recoveries"
    keys = ("declined_event_id", "approved_event_id")
    dated_by = "declined_at"

    def _watch(self, trigger: Trigger) -> StreamingQuery:
        swipes_df = self.swipes.timely_stream().dropna(
            subset=["card_token", "merchant_id"]
        )
        base_key = period_index("event_time", self.within) * self.salts

        def build_join_side(
            prefix: str, condition: Column, salted_keys: Column
        ) -> DataFrame:
            # A filter would be pushed below the watermark, so only this side would advance it.
            return swipes_df.select(
                "card_token",
                "merchant_id",
                F.explode(F.when(condition, salted_keys)).alias("lane"),
                F.col("event_id").alias(f"{prefix}_event_id"),
                F.col("event_time").alias(f"{prefix}_at"),
            )

        salted_key = base_key + F.pmod(F.xxhash64("event_id"), F.lit(self.salts))
        all_salted_keys = F.sequence(base_key, base_key + 2 * self.salts - 1)
        declines_df = build_join_side(
            "declined", F.col("declined"), all_salted_keys
        ).alias("d")
        approvals_df = build_join_side(
            "approved", ~F.col("declined"), F.array(salted_key)
        ).alias("a")
        join_condition = F.expr(f"""
            d.card_token = a.card_token AND d.merchant_id = a.merchant_id AND d.lane = a.lane
            AND approved_at > declined_at
            AND approved_at <= declined_at + INTERVAL {self.within} MICROSECONDS""")
        joined_df = declines_df.join(approvals_df, join_condition, "left").select(
            *self.keys,
            "d.card_token",
            "d.merchant_id",
            "declined_at",
            (micros_between("declined_at", "approved_at") / SECOND).alias(
                "wait_seconds"
            ),
        )
        return self._store(joined_df, trigger, self._without_idle_copies)

    def _without_idle_copies(self, joined_df: DataFrame) -> DataFrame:
        unmatched_df = (
            joined_df.where(F.isnull("approved_event_id"))
            .groupBy(joined_df.columns)
            .count()
        )
        unrecovered_df = unmatched_df.where(F.col("count") == 2 * self.salts).drop(
            "count"
        )
        return joined_df.where(F.isnotnull("approved_event_id")).union(unrecovered_df)

    def results(self) -> DataFrame:
        finalized_df = super().results()
        declines_df = self.swipes.relay.read().where(is_timely() & F.col("declined"))
        declines_df = declines_df.dropna(subset=["card_token", "merchant_id"]).select(
            F.col("event_id").alias("declined_event_id"),
            "card_token",
            "merchant_id",
            F.col("event_time").alias("declined_at"),
        )
        pending_df = declines_df.join(finalized_df, "declined_event_id", "left_anti")
        return finalized_df.unionByName(pending_df, allowMissingColumns=True)
