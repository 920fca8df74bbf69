"""Tests for table maintenance jobs across multiple runs. All tokens and corrupt data are synthetic."""

import random
from datetime import date
from unittest.mock import patch

import pytest

from paystrata.plans import compaction, refine
from paystrata.plans.erasure import erase_cards
from paystrata.plans.retention import archive_expired
from paystrata.plans.rollback import withdraw_files
from paystrata.quality.deliveries import quarantine
from paystrata.sources.lake import dead_letter_table, transfers_table
from paystrata.sources.messages import MessageFolder
from paystrata.sources.parquet import ParquetTable
from paystrata.streaming.ingest import (
    ingest_swipes_with_dead_letters,
    refine_swipes_stream,
)
from paystrata.streaming.runner import DRAIN_TRIGGER
from tests.feeds import (
    make_dataframe,
    make_kafka_message,
    minutes_after,
    make_swipe_payload,
    send,
    swipe,
    transfer,
)
from tests.support import Crash, list_data_files, collect_sorted_tuples

MINUTES_PER_DAY = 24 * 60
CARD_RISK = "gold_card_risk_daily"


@pytest.fixture
def tables(lake):
    return lake.tables()


@pytest.fixture
def deliver_swipes(spark, lake, tables):
    def append_and_refine(*rows, **options):
        tables["bronze_cards"].append(make_dataframe(spark, "cc_swipes", rows))
        return refine.refine_swipe_table(spark, lake.bronze, lake.silver, **options)

    return append_and_refine


@pytest.fixture
def deliver_transfers(spark, lake, tables):
    def append_and_refine(minute, *rows, **options):
        timestamped_rows = [
            row | {"_ingestion_timestamp": minutes_after(minute)} for row in rows
        ]
        tables["bronze_upi"].append(
            make_dataframe(spark, "upi_transactions", timestamped_rows)
        )
        return refine.refine_transfer_table(spark, lake.bronze, lake.silver, **options)

    return append_and_refine


@pytest.mark.parametrize("incremental", [False, True])
def test_silver_load_inserts_only_new_keys(deliver_transfers, tables, incremental):
    batches = [
        [],
        [transfer("A"), transfer("B", amount=0.5)],
        [
            transfer(" A ", amount=99.0, batch_date="2024-03-20"),
            transfer("B", amount=2.0),
        ],
        [],
    ]
    inserted_counts = [
        deliver_transfers(n, *rows, incremental=incremental)
        for n, rows in enumerate(batches)
    ]
    assert inserted_counts == [0, 1, 1, 0]
    assert collect_sorted_tuples(
        tables["silver_upi"].read(), "txn_id", "amount_inr"
    ) == [("A", 10), ("B", 2)]


def test_incremental_run_rereads_only_last_load(deliver_transfers):
    deliver_transfers(0, transfer("old", amount=0.5), incremental=True)
    deliver_transfers(1, transfer("A"), incremental=True)
    assert (
        deliver_transfers(1, transfer("listed late"), incremental=True, min_amount=0.1)
        == 1
    )
    assert deliver_transfers(2, min_amount=0.1) == 1


def test_compaction_removes_only_reloaded_duplicates(tables, deliver_transfers):
    rows = [transfer("A"), transfer("A"), transfer(None, amount=float("nan"))]
    deliver_transfers(0, *rows)
    deliver_transfers(1, *rows, transfer("A", _source_file="file:/in/b.json"))
    bronze = tables["bronze_upi"]
    metric_columns = ("rows_before", "rows_after", "files_after")
    assert collect_sorted_tuples(
        compaction.compact_reloads(bronze), *metric_columns
    ) == [(7, 4, 1)]
    files = list_data_files(bronze.path)
    assert collect_sorted_tuples(
        compaction.compact_reloads(bronze), *metric_columns
    ) == [(4, 4, 1)]
    assert list_data_files(bronze.path) == files


def test_compacts_partition_with_one_large_and_several_small_files(spark, tables):
    bronze = tables["bronze_upi"]
    long_note = random.Random(0).randbytes(200_000).hex()
    for note in (long_note, "short", "short"):
        bronze.append(make_dataframe(spark, "upi_transactions", [transfer(note=note)]))
    report = compaction.compact(bronze, small_file_bytes=20_000)
    assert collect_sorted_tuples(
        report, "files_before", "files_after", "rows_after"
    ) == [(3, 1, 3)]


@pytest.fixture
def stop_before_bronze_changes(lake):
    original_replace = ParquetTable.replace_partitions

    def crash_on_bronze_replace(table, *args):
        if table.path.startswith(lake.bronze):
            raise Crash
        original_replace(table, *args)

    def crash_and_retry(job):
        with patch.object(
            ParquetTable, "replace_partitions", crash_on_bronze_replace
        ), pytest.raises(Crash):
            job()
        return job()

    return crash_and_retry


def test_archive_retry_after_crash_does_not_lose_or_duplicate_rows(
    spark, lake, tables, deliver_transfers, deliver_swipes, stop_before_bronze_changes
):
    deliver_swipes()
    deliver_transfers(0, transfer("A"), transfer("A"), transfer(None))
    deliver_transfers(MINUTES_PER_DAY, transfer("young", batch_date="2024-03-17"))
    bronze = tables["bronze_upi"]
    archive_path = f"{lake.root}/archive"
    bronze.append(make_dataframe(spark, "upi_transactions", [transfer("unloaded")]))
    unexpired_files = list_data_files(f"{bronze.path}/batch_date=2024-03-17")
    report = stop_before_bronze_changes(
        lambda: archive_expired(lake, archive_path, "2024-03-17")
    )
    assert collect_sorted_tuples(report) == [
        ("UPI", "2024-03-16", 4, 3, 1, 1),
        ("UPI", "2024-03-17", 1, 0, 0, 1),
    ]
    assert collect_sorted_tuples(
        transfers_table(spark, archive_path).read(), "txn_id"
    ) == [(None,), ("A",), ("A",)]
    assert collect_sorted_tuples(bronze.read(), "txn_id") == [("unloaded",), ("young",)]
    assert unexpired_files < list_data_files(bronze.path)


def test_quarantine_copies_invalid_rows_without_modifying_bronze(
    spark, lake, tables, deliver_swipes, deliver_transfers
):
    deliver_transfers(
        0, transfer("A"), transfer(None, amount=None), transfer("B", amount=0.5)
    )
    deliver_swipes(swipe("A", amount=float("nan")), swipe("B", amount=None))
    quarantine(tables["bronze_upi"].read(), tables["bronze_cards"].read(), lake.bronze)
    transfers_df, swipes_df = (
        spark.read.parquet(f"{lake.bronze}/{feed}_quarantine") for feed in ("upi", "cc")
    )
    assert collect_sorted_tuples(transfers_df, "txn_id", "_reason") == [
        (None, "missing_key"),
        ("B", "bad_amount"),
    ]
    assert collect_sorted_tuples(swipes_df, "event_id", "city", "_reason") == [
        ("B", "Town", "bad_amount")
    ]
    assert tables["bronze_upi"].read().count() == 3


def test_dead_letter_replay_is_idempotent(spark, lake, topic):
    payloads = [
        make_swipe_payload("A"),
        make_swipe_payload("A", amount="7"),
        make_swipe_payload("B", amount="7"),
        b"?",
    ]
    send(
        topic,
        [
            make_kafka_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    ingest_swipes_with_dead_letters(
        spark, MessageFolder(str(topic)), lake.bronze, DRAIN_TRIGGER
    )
    refine.refine_swipe_table(spark, lake.bronze, lake.silver)
    for outcome in ("inserted", "duplicate"):
        replayed_df = refine.replay_dead_letters(spark, lake.bronze, lake.silver)
        expected = [(1, "duplicate"), (2, outcome), (3, "unrepairable")]
        assert collect_sorted_tuples(replayed_df, "offset", "outcome") == expected


def test_card_erasure_removes_pii_but_keeps_rows(spark, lake, tables, topic):
    other_card_payload = make_swipe_payload(
        "B", card_token="tok_2", event_time="2024-03-01"
    )
    payloads = [
        make_swipe_payload("A"),
        other_card_payload,
        b'{"card_token": "tok_1", "amo',
        b'{"card_token": "tok_10"',
    ]
    send(
        topic,
        [
            make_kafka_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    ingest_swipes_with_dead_letters(
        spark, MessageFolder(str(topic)), lake.bronze, DRAIN_TRIGGER
    )
    refine.refine_swipe_table(spark, lake.bronze, lake.silver)
    cards_df = spark.createDataFrame(
        [("tok_1",), ("tok_1",), (None,)], "card_token string"
    )

    assert list(erase_cards(lake, cards_df).values()) == [["2024-04-03"]] * 3
    for table_name in ("bronze_cards", "silver_cards"):
        stored_df = spark.read.parquet(tables[table_name].path)
        pii_rows = collect_sorted_tuples(
            stored_df, "event_id", "card_token", "cardholder_name", "last_four"
        )
        assert pii_rows == [
            ("A", None, None, None),
            ("B", "tok_2", "Test Holder", "0001"),
        ]
    dead_letters_df = dead_letter_table(spark, lake.bronze).read()
    assert collect_sorted_tuples(dead_letters_df, "offset", "raw_value") == [
        (2, None),
        (3, payloads[3]),
    ]
    assert not any(erase_cards(lake, cards_df).values())


def test_erased_card_stays_erased_after_redelivery(spark, lake, tables, topic):
    def publish_and_ingest(start_offset):
        payloads = [
            make_swipe_payload(f"E{start_offset}"),
            make_swipe_payload(amount=-1),
            make_swipe_payload(amount="7"),
        ]
        send(
            topic,
            [
                make_kafka_message(*offset_and_payload)
                for offset_and_payload in enumerate(payloads, start_offset)
            ],
        )
        ingest_swipes_with_dead_letters(
            spark, MessageFolder(str(topic)), lake.bronze, DRAIN_TRIGGER
        )
        refine_swipes_stream(
            spark, MessageFolder(str(topic)), lake.silver, DRAIN_TRIGGER
        )

    publish_and_ingest(0)
    quarantine(
        make_dataframe(spark, "upi_transactions", []),
        tables["bronze_cards"].read(),
        lake.root,
    )
    erase_cards(lake, spark.createDataFrame([("tok_1",)], "card_token string"))
    publish_and_ingest(3)
    for table, row_count in {
        "bronze/cc_swipes": 4,
        "silver/cc_swipes": 2,
        "cc_quarantine": 1,
    }.items():
        stored_df = spark.read.parquet(f"{lake.root}/{table}")
        assert (
            collect_sorted_tuples(stored_df, "card_token", "cardholder_name")
            == [(None, None)] * row_count
        )
    assert (
        collect_sorted_tuples(dead_letter_table(spark, lake.bronze).read(), "raw_value")
        == [(None,)] * 2
    )
