"""Streaming jobs produce the same tables regardless of batch boundaries, restarts and crashes."""

import time
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StringType

from paystrata.operators.merge import unstored
from paystrata.plans.refine import load_swipes
from paystrata.schemas import SWIPE_PAYLOAD, with_fields
from paystrata.sources.lake import dead_letter_table, swipes_table, transfers_table
from paystrata.sources.messages import MessageFolder
from paystrata.sources.parquet import ParquetTable
from paystrata.sources.scratch import scratch_scope
from paystrata.specs import load_spec
from paystrata.streaming import ingest, summaries
from paystrata.streaming.declines import DeclineRecoveries, DeclineStreaks
from paystrata.streaming.runner import DRAIN_TRIGGER, Trigger, run_batches
from paystrata.streaming.sessions import CardSessions
from tests.feeds import (
    APRIL_TIMESTAMP,
    make_dataframe,
    land,
    make_kafka_message,
    minutes_after,
    make_swipe_payload,
    make_transfer_record,
    send,
    swipe,
    write_extract,
)
from tests.support import (
    Crash,
    assert_same_rows,
    collect_records,
    run_duckdb_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.slow


def make_swipe_message(
    offset, event_id, arrival_minute, happened=None, part=0, **fields
):
    """Build a Kafka swipe message, with arrival and event times in minutes after APRIL_TIMESTAMP."""
    event_time = minutes_after(
        arrival_minute if happened is None else happened, APRIL_TIMESTAMP
    ).isoformat()
    value = make_swipe_payload(event_id, event_time=event_time, **fields)
    return make_kafka_message(
        offset, value, minutes_after(arrival_minute, APRIL_TIMESTAMP), part
    )


# Synthetic messages, two of which are intentionally malformed.
EARLY_MESSAGES = [
    make_swipe_message(0, "lone", 0, card_token="tok_2", is_declined=True),
    make_swipe_message(1, "first decline", 200, is_declined=True),
    make_swipe_message(2, "second decline", 250, is_declined=True),
    make_kafka_message(3, None, minutes_after(250, APRIL_TIMESTAMP)),
]
LATE_MESSAGES = [
    make_swipe_message(4, "first decline", 251),
    make_swipe_message(5, "out of order", 252, happened=225, is_declined=True),
    make_swipe_message(6, "recovery", 255),
    make_swipe_message(7, "a month late", 256, happened=-30 * 1440),
    make_kafka_message(8, b"{}", minutes_after(257, APRIL_TIMESTAMP)),
    make_swipe_message(9, "much later", 600),
]


def crash_after_the_first_write():
    original_write = ParquetTable._write

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise Crash

    return patch.object(ParquetTable, "_write", write_then_crash)


def crash_before_the_checkpoint():
    @contextmanager
    def crash_on_scope_exit():
        with scratch_scope():
            yield
        raise Crash

    return patch("paystrata.streaming.runner.scratch_scope", crash_on_scope_exit)


@pytest.fixture(params=[crash_after_the_first_write, crash_before_the_checkpoint])
def crash_and_restart(request):
    def run(run_stream):
        with request.param(), pytest.raises(StreamingQueryException, match="Crash"):
            run_stream()
        run_stream()

    return run


@pytest.fixture
def play(topic, crash_and_restart):
    """Process EARLY_MESSAGES, then process LATE_MESSAGES with an injected crash and a restart."""

    def run(run_stream):
        source = MessageFolder(str(topic))
        send(topic, EARLY_MESSAGES)
        run_stream(source)
        send(topic, LATE_MESSAGES)
        crash_and_restart(lambda: run_stream(source))

    return run


@pytest.fixture
def undisturbed(tmp_path):
    extract = write_extract(
        tmp_path / "extract", {"card_messages": EARLY_MESSAGES + LATE_MESSAGES}
    )
    return lambda name: run_duckdb_sql(load_spec(name), extract)


def test_bronze_stores_each_message_exactly_once(spark, lake, play, undisturbed):
    play(lambda source: ingest.ingest_swipes(spark, source, lake.bronze, DRAIN_TRIGGER))
    bronze = swipes_table(spark, lake.bronze)
    assert_same_rows(
        collect_records(bronze.read()), undisturbed("bronze_card_stream_ingest")
    )
    assert collect_sorted_tuples(
        bronze.read(["2024-03-04"]), "offset", "event_date"
    ) == [(7, date(2024, 3, 4))]


def test_routes_each_message_to_bronze_or_dead_letters_exactly_once(spark, lake, play):
    play(
        lambda source: ingest.ingest_swipes_with_dead_letters(
            spark, source, lake.bronze, DRAIN_TRIGGER
        )
    )
    assert swipes_table(spark, lake.bronze).read().count() == 8
    dead_letters_df = dead_letter_table(spark, lake.bronze).read()
    assert collect_sorted_tuples(dead_letters_df, "offset", "reason") == [
        (3, "empty"),
        (8, "missing_key"),
    ]


def test_silver_stream_stores_each_swipe_exactly_once(spark, lake, play, undisturbed):
    play(
        lambda source: ingest.refine_swipes_stream(
            spark, source, lake.silver, DRAIN_TRIGGER
        )
    )
    silver_df = swipes_table(spark, lake.silver).read()
    assert_same_rows(collect_records(silver_df), undisturbed("stream_silver_cards"))


def test_risk_windows_count_each_on_time_swipe_exactly_once(
    spark, lake, play, undisturbed
):
    play(
        lambda source: summaries.maintain_risk_windows(
            spark, source, lake.gold, DRAIN_TRIGGER
        )
    )
    windows_df = summaries.open_risk_windows_table(spark, lake.gold).read()
    assert_same_rows(
        collect_records(windows_df), undisturbed("stream_card_risk_windows")
    )
    assert collect_sorted_tuples(
        summaries.open_skipped_swipes_table(spark, lake.gold).read()
    ) == [(0, 0, 0), (1, 1, 0)]


@pytest.mark.parametrize(
    "kind, settled", [(CardSessions, 2), (DeclineStreaks, 1), (DeclineRecoveries, 4)]
)
def test_monitors_preserve_state_across_restarts(
    spark, lake, play, undisturbed, kind, settled
):
    monitor = kind(spark, lake.gold)
    play(lambda source: monitor.start(source, DRAIN_TRIGGER))
    assert_same_rows(
        collect_records(monitor.results()), undisturbed(f"stream_{monitor.name}")
    )
    assert monitor.table.read().count() == settled


@pytest.mark.parametrize(
    "kind, columns, expected",
    [
        (DeclineRecoveries, ["approved_event_id"], [("recovery",)]),
        (CardSessions, ["txn_count"], [(1,), (1,), (1,), (1,), (2,)]),
    ],
)
def test_lagging_partition_causes_no_data_loss(
    spark, lake, topic, kind, columns, expected
):
    def make_leading_message(offset):
        return make_swipe_message(
            offset, f"ahead {offset}", 2000 * offset, card_token="tok_2"
        )

    batches = [
        [make_leading_message(0)],
        [
            make_leading_message(1),
            make_swipe_message(0, "decline", 10, part=1, is_declined=True),
        ],
        [
            make_leading_message(2),
            make_swipe_message(1, "decline", 11, part=1, is_declined=True),
        ],
        [make_leading_message(3), make_swipe_message(2, "recovery", 15, part=1)],
    ]
    monitor = kind(spark, lake.gold)
    for batch in batches:
        send(topic, batch)
        monitor.start(MessageFolder(str(topic)), DRAIN_TRIGGER)
    assert collect_sorted_tuples(monitor.results(), *columns) == expected


def test_card_jobs_share_key_only_deduplication_state(spark, lake, topic):
    send(topic, EARLY_MESSAGES + LATE_MESSAGES)
    summaries.maintain_risk_windows(
        spark, MessageFolder(str(topic)), lake.gold, DRAIN_TRIGGER
    )
    downstream_monitor = DeclineStreaks(spark, lake.gold)
    downstream_monitor.start(None, DRAIN_TRIGGER)
    assert collect_sorted_tuples(downstream_monitor.results(), "event_id") == [
        ("out of order",)
    ]
    (operator_dir,) = Path(lake.gold, "checkpoints", "first_swipes", "state").glob(
        "[0-9]*"
    )
    state_df = spark.read.format("statestore").load(str(operator_dir.parents[1]))
    assert (
        state_df.select("key.*").columns == ["key"]
        and "card_token" not in state_df.schema.json()
    )


def test_cards_in_same_state_bucket_have_independent_streaks(spark, lake, topic):
    # One card for each possible sequence of five declines (1) and approvals (0).
    cards = [f"{number:05b}" for number in range(32)]
    monitor = DeclineStreaks(spark, lake.gold, buckets=2)
    for positions in (range(2), range(2, 5)):
        messages = [
            make_swipe_message(
                32 * pos + n,
                f"{card}:{pos}",
                pos,
                card_token=card,
                is_declined=card[pos] == "1",
            )
            for pos in positions
            for n, card in enumerate(cards)
        ]
        send(topic, messages)
        monitor.start(MessageFolder(str(topic)), DRAIN_TRIGGER)
    streak_starts = {card: card.index("111") for card in cards if "111" in card}
    expected = [
        (f"{card}:{pos}", f"{card}:{pos + 2}") for card, pos in streak_starts.items()
    ]
    assert (
        collect_sorted_tuples(monitor.results(), "first_event_id", "event_id")
        == expected
    )
    state_df = spark.read.format("statestore").load(
        f"{lake.gold}/checkpoints/decline_streaks"
    )
    assert state_df.count() == 2


def test_silver_stream_reads_target_table_only_after_external_load(spark, lake, topic):
    def ingest_and_count_lookups(offset, event_id):
        send(topic, [make_swipe_message(offset, event_id, 0)])
        with patch("paystrata.streaming.silver.unstored", wraps=unstored) as lookup_spy:
            ingest.refine_swipes_stream(
                spark, MessageFolder(str(topic)), lake.silver, DRAIN_TRIGGER
            )
        return lookup_spy.call_count

    assert ingest_and_count_lookups(0, "A") == 0
    load_swipes(make_dataframe(spark, "cc_swipes", map(swipe, "BCD")), lake.silver)
    assert [ingest_and_count_lookups(*event) for event in enumerate("BCDAE", 1)] == [
        1,
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted_tuples(
        swipes_table(spark, lake.silver).read(), "event_id"
    ) == list(zip("ABCDE"))


def test_added_field_is_still_populated_after_restart_with_original_schema(
    spark, lake, topic
):
    evolved_schema = with_fields(SWIPE_PAYLOAD, wallet=StringType())
    for offset, schema in enumerate([SWIPE_PAYLOAD, evolved_schema, SWIPE_PAYLOAD]):
        send(topic, [make_swipe_message(offset, "E", 0, wallet="w")])
        ingest.ingest_swipes(
            spark, MessageFolder(str(topic)), lake.bronze, DRAIN_TRIGGER, schema
        )
    bronze_df = swipes_table(spark, lake.bronze).read()
    assert collect_sorted_tuples(bronze_df, "offset", "wallet") == [
        (0, None),
        (1, "w"),
        (2, "w"),
    ]


def test_file_is_loaded_exactly_once_including_duplicate_records(
    spark, lake, landing, crash_and_restart
):
    land(landing, "a.json", [make_transfer_record("T1"), make_transfer_record("T1")])
    crash_and_restart(
        lambda: ingest.ingest_new_transfer_files(
            spark, str(landing), lake.bronze, DRAIN_TRIGGER
        )
    )
    assert transfers_table(spark, lake.bronze).read().count() == 2


def test_live_summary_counts_each_transfer_exactly_once(
    spark, lake, landing, crash_and_restart
):
    def run_stream():
        summaries.maintain_upi_daily(spark, str(landing), lake.gold, DRAIN_TRIGGER)

    land(
        landing,
        "a.json",
        [make_transfer_record("T1"), make_transfer_record("T2", amount=0)],
    )
    run_stream()
    land(
        landing,
        "b.json",
        [
            make_transfer_record("T1", amount=99),
            make_transfer_record("T2", amount=1.1, status="failed"),
        ],
    )
    crash_and_restart(run_stream)
    summary_df = summaries.open_live_upi_daily_table(spark, lake.gold).read()
    assert collect_sorted_tuples(
        summary_df, "txn_count", "total_amount", "failure_rate"
    ) == [(2, 11.1, 0.5)]


def test_stream_leaves_session_config_unchanged(spark, lake, topic):
    original_conf = spark.conf.getAll
    send(topic, EARLY_MESSAGES)
    ingest.ingest_swipes(spark, MessageFolder(str(topic)), lake.bronze, DRAIN_TRIGGER)
    assert spark.conf.getAll == original_conf


def test_ingest_stays_active_with_processing_time_trigger(spark, lake, topic):
    send(topic, EARLY_MESSAGES)
    source = MessageFolder(str(topic))
    trigger = Trigger("200 milliseconds")
    query = ingest.ingest_swipes(spark, source, lake.bronze, trigger)
    try:
        query.processAllAvailable()
        send(topic, LATE_MESSAGES)
        bronze = swipes_table(spark, lake.bronze)
        deadline = time.monotonic() + 120
        while (
            bronze.read().count() < len(EARLY_MESSAGES + LATE_MESSAGES)
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        assert query.isActive and bronze.read().count() == len(
            EARLY_MESSAGES + LATE_MESSAGES
        )
    finally:
        query.stop()


def test_state_store_config_is_isolated_from_caller_session(spark, topic, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    providers = []

    def record_providers(batch):
        providers.append(
            [
                session.conf.get(conf_key, None)
                for session in (batch.rows.sparkSession, spark)
            ]
        )

    send(topic, EARLY_MESSAGES)
    run_batches(
        MessageFolder(str(topic)).stream(spark),
        record_providers,
        str(tmp_path / "checkpoint"),
        DRAIN_TRIGGER,
    )
    [(stream_provider, caller_provider)] = providers
    assert (
        stream_provider.endswith("RocksDBStateStoreProvider")
        and caller_provider is None
    )
