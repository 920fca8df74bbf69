"""Screening tracks per-card history regardless of the arrival order of swipes and disputes."""

from pathlib import Path

import pytest

from paystrata.streaming.runner import DRAIN_TRIGGER
from paystrata.streaming.screening import SwipeScreeningPipeline
from tests.feeds import make_dataframe, minutes_after, swipe
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.slow


def make_swipe_at(event_id, minute, card, **fields):
    return swipe(
        event_id,
        event_time=minutes_after(minute),
        offset=minute,
        card_token=card,
        **fields,
    )


def make_dispute_at(event_id, minute, reason="FRAUD"):
    return dict(
        dispute_id=minute,
        event_id=event_id,
        opened_at=minutes_after(minute),
        reason=reason,
    )


def test_disputes_are_matched_to_cards_without_keeping_all_swipes_in_state(spark, lake):
    first_batch = [
        make_swipe_at("a1", 0, "a"),
        make_swipe_at("a2", 11, "a", country=None),
        make_swipe_at("c1", 12, "c"),
    ]
    second_batch = [
        make_swipe_at("a3", 20, "a"),
        make_swipe_at("a4", 21, "a"),
        make_swipe_at("a1", 22, "a"),
    ]
    second_batch += [
        make_swipe_at("b1", 23, "b"),
        make_swipe_at("b2", 24, "b"),
        make_swipe_at("c2", 25, "c"),
    ]
    second_batch += [make_swipe_at("none", 26, None)]
    runs = [
        {
            "cc_swipes": first_batch,
            "card_disputes": [
                make_dispute_at("b1", 13),
                make_dispute_at("c1", 14, "OTHER"),
            ],
        },
        {"cc_swipes": second_batch, "card_disputes": [make_dispute_at("a1", 20)]},
    ]
    pipeline = SwipeScreeningPipeline(spark, lake.gold, minutes_after(10).isoformat())
    pipeline.train(*[make_dataframe(spark, *table) for table in runs[0].items()])
    for run in runs:
        streams = []
        for table_name, records in run.items():
            df = make_dataframe(spark, table_name, records)
            source_path = f"{lake.root}/{table_name}"
            df.write.mode("append").parquet(source_path)
            streams.append(spark.readStream.schema(df.schema).parquet(source_path))
        pipeline.start(*streams, DRAIN_TRIGGER)

    assert collect_sorted_tuples(
        pipeline.table.read(), "event_id", "prior_swipes", "card_reported"
    ) == [
        ("a2", 1, False),
        ("a3", 2, False),
        ("a4", 3, True),
        ("b1", 0, False),
        ("b2", 1, True),
        ("c1", 0, False),
        ("c2", 1, False),
        ("none", 0, False),
    ]
    stateful_queries = {
        state_dir.parent.name for state_dir in Path(lake.gold).rglob("state")
    }
    assert stateful_queries == {"first_swipes", "cards"}
