"""A refresh retries, resumes, locks the lake and succeeds only if its data quality checks pass."""

import os
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from paystrata.plans.refine import rescore_swipes
from paystrata.plans.refresh import STEPS, Refresh, table_sizes
from paystrata.plans.runs import RunRecord
from paystrata.quality.checks import ChecksFailed
from paystrata.sources.lake import GOLD_TABLES, dead_letter_table
from paystrata.sources.locks import LakeLocked, exclusive
from paystrata.sources.messages import MessageFolder
from tests.feeds import (
    land,
    make_kafka_message,
    make_swipe_payload,
    make_transfer_record,
    send,
)
from tests.support import Crash, list_data_files, collect_sorted_tuples

pytestmark = pytest.mark.slow

STAGES = [stage for stages in STEPS.values() for stage in stages]


@pytest.fixture
def refresh(lake, landing, topic):
    land(
        landing,
        "a.json",
        [
            make_transfer_record("T1"),
            make_transfer_record("T1"),
            make_transfer_record("T2", amount=0),
        ],
    )
    send(
        topic,
        [
            make_kafka_message(0, make_swipe_payload("E1")),
            make_kafka_message(1, make_swipe_payload("E2")),
            make_kafka_message(2, None),
        ],
    )
    sources = str(landing), MessageFolder(str(topic))
    return lambda **options: Refresh(
        lake, *sources, retry_delay=timedelta(0), **options
    )


def payments(lake):
    counts = dict(
        collect_sorted_tuples(table_sizes(lake), "table_name", "payment_count")
    )
    return [counts[name] for name in lake.tables()]


@pytest.mark.parametrize("incremental, landed_rows", [(False, 7), (True, 4)])
def test_second_run_ingests_new_data(
    refresh, lake, landing, topic, incremental, landed_rows
):
    assert refresh(incremental=incremental).run().is_complete
    land(landing, "b.json", [make_transfer_record("T3")])
    send(
        topic,
        [
            make_kafka_message(3, make_swipe_payload("E2")),
            make_kafka_message(4, make_swipe_payload("E3")),
        ],
    )
    assert refresh(incremental=incremental).run().is_complete
    assert payments(lake) == [landed_rows, 5, 2, 3, 2, 3, 5]


def test_incremental_run_processes_only_changed_partitions(
    spark, refresh, lake, landing, topic
):
    def list_gold_files():
        return {
            file
            for name in GOLD_TABLES
            for file in list_data_files(lake.tables()[name].path)
        }

    refresh(incremental=True).run()
    initial_files = list_gold_files()
    # Corrupt the existing bronze files so that any run that reads an old partition fails.
    for file in list_data_files(lake.bronze):
        file.write_bytes(b"not a Parquet file")
    land(
        landing,
        "b.json",
        [make_transfer_record("T3", timestamp="2024-05-01", batch_date="2024-05-02")],
    )
    send(
        topic,
        [
            make_kafka_message(
                3, make_swipe_payload("E3", event_time="2024-05-03", fraud_score=0.7)
            )
        ],
    )
    assert refresh(incremental=True).run().is_complete
    assert initial_files < list_gold_files()

    rescore_swipes(spark, lake.silver, date(2024, 5, 3), date(2024, 5, 3), 0.6)
    refresh(incremental=True).run()
    risk_df = lake.tables()["gold_card_risk_daily"].read()
    assert collect_sorted_tuples(risk_df, "fraud_tier", "txn_count") == [
        ("LOW", 2),
        ("MEDIUM", 1),
    ]
    assert initial_files < list_gold_files()


def test_incremental_run_checks_key_uniqueness_across_all_partitions(refresh, lake):
    refresh(incremental=True).run()
    silver_table = lake.tables()["silver_upi"]
    silver_table.append(
        silver_table.read().withColumn("batch_date", F.lit("2024-05-01"))
    )
    for _ in range(2):
        with pytest.raises(ChecksFailed, match="silver_upi.txn_id unique: 2 rows"):
            refresh(incremental=True).run()


def test_dead_letters_can_be_excluded_from_bronze(spark, refresh, lake):
    refresh(dead_letters=True).run(until="bronze")
    assert lake.tables()["bronze_cards"].read().count() == 2
    assert collect_sorted_tuples(
        dead_letter_table(spark, lake.bronze).read(), "reason"
    ) == [("empty",)]


def test_exhausted_retries_block_downstream_stages_until_resume(spark, refresh, lake):
    failure_patch = patch(
        "paystrata.plans.refresh.refine_swipe_table", side_effect=Crash
    )
    with failure_patch, pytest.raises(Crash):
        refresh().run()
    failed_run = RunRecord(spark, lake.root)
    assert not failed_run.is_complete
    assert [failed_run.attempts(stage) for stage in STAGES] == [
        1,
        1,
        1,
        3,
        0,
        0,
        0,
        0,
        0,
    ]

    resumed_run = refresh().run()
    assert [resumed_run.attempts(stage) for stage in STAGES] == [
        1,
        1,
        1,
        4,
        1,
        1,
        1,
        1,
        1,
    ]
    assert payments(lake) == [3, 3, 1, 2, 1, 2, 3]


def test_failed_quality_check_fails_run(spark, refresh, lake):
    refresh().run(until="silver")
    silver_table = lake.tables()["silver_upi"]
    silver_table.append(silver_table.read())
    with pytest.raises(ChecksFailed, match="silver_upi.txn_id unique: 2 rows"):
        refresh().run()
    failed_run = RunRecord(spark, lake.root)
    assert not failed_run.is_complete and not failed_run.attempts("export")


def test_lake_lock_prevents_concurrent_runs(spark, refresh, lake):
    with exclusive(spark, lake.root), pytest.raises(LakeLocked):
        refresh().run()
    assert not Path(lake.bronze).exists()


def test_stale_lock_expires(spark, lake):
    stale_lock = Path(lake.root, "_runs", "lock-0")
    stale_lock.parent.mkdir(parents=True)
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with exclusive(spark, lake.root), pytest.raises(LakeLocked), exclusive(
        spark, lake.root
    ):
        pass
    assert stale_lock.exists()
