"""End-to-end tests for the command-line interface."""

import shlex
from unittest.mock import patch

import pytest

from paystrata.catalog import QUERIES
from paystrata.cli import build_parser, main
from paystrata.cli.options import build_message_source, build_trigger
from paystrata.sources.messages import KafkaTopic
from paystrata.streaming.runner import Trigger
from tests.feeds import (
    land,
    make_kafka_message,
    make_swipe_payload,
    make_transfer_record,
    send,
    write_extract,
)
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.slow


@pytest.fixture
def run(spark, lake, landing, topic, monkeypatch):
    """Return a CLI runner with the lake's paths configured through environment variables."""
    land(
        landing,
        "a.json",
        [make_transfer_record("T1"), make_transfer_record("T2", amount=3)],
    )
    payloads = [
        make_swipe_payload("E1", fraud_score=0.7, wallet="w"),
        make_swipe_payload("E2", amount="4.5"),
    ]
    send(
        topic,
        [
            make_kafka_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    monkeypatch.setenv("UPI_OUTPUT_DIR", str(landing))
    for layer in ("bronze", "silver", "gold"):
        monkeypatch.setenv(f"DELTA_{layer.upper()}_PATH", getattr(lake, layer))

    def run_command(line, expected_exit_code=0):
        with patch("paystrata.cli.build_session", return_value=spark):
            assert (
                main(shlex.split(line.format(lake=lake.root, topic=topic)))
                == expected_exit_code
            )

    return run_command


def test_options_override_env_vars_which_override_defaults(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "broker:9092")
    monkeypatch.setenv("FRAUD_SCORE_THRESHOLD", "0.6")
    monkeypatch.setenv("CC_SWIPE_TOPIC", "from-environment")
    args = build_parser().parse_args(
        ["live-silver", "--silver", "s", "--topic", "given"]
    )
    assert args.threshold == 0.6
    assert build_message_source(args) == KafkaTopic("broker:9092", "given")
    assert build_trigger(args) == Trigger("30 seconds")


def test_passes_extra_kafka_options_to_source(monkeypatch):
    # The credential is a dummy test value.
    monkeypatch.setenv("PAYSTRATA_KAFKA_JAAS_CONFIG", "test-login")
    line = "ingest-swipes --bronze b --kafka k --kafka-option a=b=c --max-messages 9"
    source = build_message_source(build_parser().parse_args(line.split()))
    expected = {
        "a": "b=c",
        "maxOffsetsPerTrigger": "9",
        "kafka.sasl.jaas.config": "test-login",
    }
    assert source.overrides == expected and "test-login" not in repr(source)


def test_path_options_have_no_default(monkeypatch):
    monkeypatch.delenv("DELTA_BRONZE_PATH", raising=False)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["refine-swipes", "--silver", "s"])


def test_every_query_is_listed_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line for line in lines if line and not line.startswith(" ")] == sorted(
        QUERIES
    )


def test_maintenance_and_query_commands_run_after_refresh(
    spark, lake, run, tmp_path, monkeypatch
):
    # The salt is a dummy test value.
    monkeypatch.setenv("PAYSTRATA_SALT", "test-salt")
    (tmp_path / "cards.txt").write_text("tok_1\n")
    run("refresh --lake {lake} --messages {topic} --retry-delay 0")
    run(
        "rescore --lake {lake} --first-day 2024-04-01 --last-day 2024-04-07 --threshold 0.6"
    )
    run("compact --lake {lake}")
    run(f"erase-cards --lake {{lake}} --cards {tmp_path}/cards.txt")
    run(f"mask --output {tmp_path}")
    run(f"query bank_net_positions {{lake}} --output {tmp_path}/positions")

    assert collect_sorted_tuples(
        lake.tables()["gold_card_risk_daily"].read(), "fraud_tier"
    ) == [("MEDIUM",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cc_swipes_masked"), "card_key"
    ) == [(None,)]
    positions_df = spark.read.parquet(f"{tmp_path}/positions")
    assert collect_sorted_tuples(positions_df, "bank", "net_amount") == [
        ("BANK_A", -13),
        ("BANK_B", 13),
    ]


def test_builds_star_schema_and_fraud_tables_then_rolls_back_and_archives(
    spark, lake, run, tmp_path
):
    extract_dir = write_extract(tmp_path / "extract", {})
    disputes_option = f"--disputes {extract_dir}/card_disputes.parque?"
    run("refresh --lake {lake} --messages {topic} --incremental --widen")
    # The salt is a dummy test value.
    with patch.dict("os.environ", PAYSTRATA_SALT="test-salt"):
        run(f"build-star --categories {extract_dir}/merchant_categories.parquet")
    run(f"build-cases {disputes_option}")
    run(f"screen {disputes_option} --cutoff 2024-04-01 --drain")
    for table, row_count in {
        "fact_swipes": 1,
        "fraud_cases": 0,
        "screened_swipes": 1,
    }.items():
        assert spark.read.parquet(f"{lake.gold}/{table}").count() == row_count

    (tmp_path / "bad.txt").write_text(
        lake.tables()["bronze_upi"].read().first()["_source_file"]
    )
    run(f"withdraw --lake {{lake}} --files {tmp_path}/bad.txt")
    run(f"archive --lake {{lake}} --archive {tmp_path}/archive --before 9999-01-01")
    run("check --lake {lake}")
    assert [table.read().count() for table in lake.tables().values()] == [
        0,
        0,
        0,
        1,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "line, table",
    [
        ("ingest-new-transfers", "bronze/upi_transactions"),
        ("live-silver --messages {topic}", "silver/cc_swipes"),
        ("live-upi-daily", "gold/live_upi_daily"),
        ("live-risk-windows --messages {topic}", "gold/card_risk_windows"),
        ("monitor decline_streaks --messages {topic}", "gold/decline_streaks"),
    ],
)
def test_each_streaming_command_populates_its_table(
    spark, lake, topic, run, line, table
):
    send(
        topic,
        [
            make_kafka_message(
                offset, make_swipe_payload(f"D{offset}", is_declined=True)
            )
            for offset in (2, 3, 4)
        ],
    )
    run(f"{line} --drain")
    assert not spark.read.parquet(f"{lake.root}/{table}").isEmpty()
