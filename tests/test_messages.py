"""Tests for decoding, dead-lettering and repairing card messages, using synthetic bad payloads."""

import json
from unittest.mock import MagicMock

import pytest

from paystrata.layers.bronze import decode_swipes
from paystrata.layers.dead_letters import (
    repair_dead_letters,
    split_dead_letters,
    classify_messages,
)
from paystrata.sources.messages import KafkaTopic
from tests.feeds import make_dataframe, make_kafka_message, make_swipe_payload
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("either_mode")

# (payload, expected event ID, expected amount, expected dead-letter reason)
CASES = [
    (make_swipe_payload(trace={"hops": 3}), "E1", 10.0, None),
    (make_swipe_payload(event_id=7, event_time="soon"), "7", 10.0, None),
    (make_swipe_payload(amount="12.5"), "E1", None, "malformed"),
    (make_swipe_payload(amount="NaN"), "E1", None, "malformed"),
    (make_swipe_payload(fraud_score="Infinity"), "E1", 10.0, "malformed"),
    (json.dumps(make_swipe_payload()).encode() + b" junk", None, None, "malformed"),
    (json.dumps(make_swipe_payload()).encode() * 2, None, None, "malformed"),
    (json.dumps(make_swipe_payload()).encode() + b" \n", "E1", 10.0, None),
    (make_swipe_payload(is_declined="true"), "E1", 10.0, "malformed"),
    (make_swipe_payload(network_latency_ms=1.5), "E1", 10.0, "malformed"),
    (json.dumps(make_swipe_payload())[:-1].encode(), None, None, "malformed"),
    (json.dumps([make_swipe_payload()]).encode(), None, None, "malformed"),
    (b"{'event_id': 'E1'}", None, None, "malformed"),
    (b'{"event_id": "\xff"}', None, None, "malformed"),
    (b" \n", None, None, "empty"),
    (None, None, None, "empty"),
    (b"{}", None, None, "missing_key"),
]


def messages(spark, payloads):
    return make_dataframe(
        spark,
        "card_messages",
        [
            make_kafka_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )


def test_every_message_becomes_one_bronze_row(spark):
    bronze_df = decode_swipes(messages(spark, [case[0] for case in CASES]))
    expected = [(offset, *case[1:3]) for offset, case in enumerate(CASES)]
    assert collect_sorted_tuples(bronze_df, "offset", "event_id", "amount") == expected


def test_messages_split_into_valid_rows_and_dead_letters_with_raw_bytes(spark):
    messages_df = messages(spark, [case[0] for case in CASES])
    valid_df, dead_letters_df = split_dead_letters(classify_messages(messages_df))
    reasons = [case[3] for case in CASES]
    assert valid_df.columns == decode_swipes(messages_df).columns
    assert collect_sorted_tuples(valid_df, "offset") == [
        (offset,) for offset, reason in enumerate(reasons) if not reason
    ]
    assert collect_sorted_tuples(dead_letters_df, "offset", "raw_value", "reason") == [
        (*row, reason)
        for row, reason in zip(
            collect_sorted_tuples(messages_df, "offset", "value"), reasons
        )
        if reason
    ]


def test_repair_casts_quoted_values_to_schema_types(spark):
    payloads = [
        make_swipe_payload(
            "quoted", amount="12.50", fraud_score="0.8", is_declined="true"
        ),
        make_swipe_payload("worded", amount="Rs 4", fraud_score=[1], is_declined="yes"),
        b"plain text",
    ]
    _, dead_letters_df = split_dead_letters(
        classify_messages(messages(spark, payloads))
    )
    assert collect_sorted_tuples(
        repair_dead_letters(dead_letters_df),
        "event_id",
        "amount",
        "fraud_score",
        "is_declined",
    ) == [
        ("quoted", 12.5, 0.8, True),
        ("worded", None, None, None),
    ]


def test_kafka_topic_defaults_to_latest_offsets_and_tolerates_data_loss():
    assert KafkaTopic(
        "broker:9092", overrides={"maxOffsetsPerTrigger": "9"}
    ).options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "credit-card-swipes",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_topic_passes_auth_options_and_rate_limit_to_connector():
    spark = MagicMock(**{"sparkContext.defaultParallelism": 40})
    topic = KafkaTopic("broker:9092", overrides={"kafka.security.protocol": "SASL_SSL"})
    topic.limited(500).stream(spark)
    spark.readStream.format.assert_called_once_with("kafka")
    reader_options = spark.readStream.format().options.call_args.kwargs
    assert reader_options == topic.options() | {
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "40",
    }
