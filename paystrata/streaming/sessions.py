"""Sessionization of card activity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.risk import is_fraud_flagged
from paystrata.functions.times import MINUTE
from paystrata.operators.skew import salted_join
from paystrata.streaming.arrivals import is_timely
from paystrata.streaming.monitor import Monitor
from paystrata.streaming.runner import Trigger


@dataclass(frozen=True)
class CardSessions(Monitor):
    """Groups each card's on-time swipes into sessions with gaps of at most ``gap`` microseconds.

    Sessions are merged within each partition first, so a hot key sends few rows to the state store.
    """

    gap: int = 30 * MINUTE

    name = "card_sessions"
    keys = ("card_token", "first_swipe_at")
    dated_by = "first_swipe_at"

    def _watch(self, trigger: Trigger) -> StreamingQuery:
        return self._store(self._sessions(self.swipes.timely_stream()), trigger)

    def results(self) -> DataFrame:
        closed_sessions = super().results()
        swipes = self.swipes.relay.read().filter(is_timely())
        last_session_ends = closed_sessions.groupBy("card_token").agg(
            F.max("last_swipe_at").alias("closed_through")
        )
        is_open = ~(F.col("event_time") <= F.col("closed_through")).eqNullSafe(True)
        open_session_swipes = salted_join(
            swipes, last_session_ends, ["card_token"], "left"
        ).filter(is_open)
        return closed_sessions.unionByName(self._sessions(open_session_swipes))

    def _sessions(self, swipes: DataFrame) -> DataFrame:
        session_window = F.session_window("event_time", f"{self.gap} microseconds")
        is_flagged = is_fraud_flagged("fraud_score", "declined", self.threshold)
        sessions = swipes.filter(F.isnotnull("card_token")).groupBy(
            "card_token", session_window
        )
        return sessions.agg(
            F.min("event_time").alias("first_swipe_at"),
            F.max("event_time").alias("last_swipe_at"),
            F.count("*").alias("txn_count"),
            F.size(F.collect_set("merchant_id")).cast("long").alias("merchant_count"),
            F.count_if("declined").alias("declined_count"),
            F.count_if(is_flagged).alias("flagged_count"),
        ).drop("session_window")
