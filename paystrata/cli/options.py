"""Shared CLI options. Some can also be set through environment variables."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from paystrata.functions.risk import FRAUD_THRESHOLD, MIN_TRANSFER
from paystrata.sources.database import Database
from paystrata.sources.messages import (
    DEFAULT_TOPIC,
    KafkaTopic,
    MessageFolder,
    MessageSource,
)
from paystrata.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger

Option = Callable[[ArgumentParser], object]


def option(flag: str, text: str, env_var: str | None = None, **kwargs: Any) -> Option:
    """Define an option that is required unless it has a default or its ``env_var`` is set."""

    def add_option(parser: ArgumentParser) -> None:
        settings = dict(kwargs)
        if env_var and os.environ.get(env_var):
            settings["default"] = os.environ[env_var]
        if flag.startswith("-"):
            settings["required"] = "default" not in settings
        parser.add_argument(
            flag, help=f"{text} (${env_var})" if env_var else text, **settings
        )

    return add_option


def flag_option(flag: str, text: str) -> Option:
    return option(flag, text, action="store_true", default=False)


def name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def get_env_secret(env_var: str) -> str:
    """Read a required secret from the environment, which keeps it out of process listings."""
    if not os.environ.get(env_var):
        raise SystemExit(f"set {env_var}")
    return os.environ[env_var]


LAKE = option("--lake", "root of the lake, holding bronze, silver and gold")
LANDING = option("--landing", "folder in which transfer files land", "UPI_OUTPUT_DIR")
BRONZE = option("--bronze", "root of the bronze tables", "DELTA_BRONZE_PATH")
SILVER = option("--silver", "root of the silver tables", "DELTA_SILVER_PATH")
GOLD = option("--gold", "root of the gold tables", "DELTA_GOLD_PATH")

MIN_AMOUNT = option(
    "--min-amount",
    "least transfer to keep",
    "MIN_TXN_AMOUNT",
    type=float,
    default=MIN_TRANSFER,
)
THRESHOLD = option(
    "--threshold",
    "score to flag",
    "FRAUD_SCORE_THRESHOLD",
    type=float,
    default=FRAUD_THRESHOLD,
)
INCREMENTAL = flag_option(
    "--incremental", "take only what is new since the last such run"
)
EVOLVE_SCHEMA = flag_option(
    "--widen", "let bronze take new fields of the transfer files"
)
FOLLOW = flag_option(
    "--follow", "read the first deliveries that another live card job finds"
)
DEAD_LETTERS = flag_option(
    "--dead-letters", "keep unusable messages, bytes and all, in their own table"
)
DATABASE = option(
    "--url", "JDBC address to export gold to", "PAYSTRATA_DATABASE_URL", default=None
)

SOURCE = (
    option("--kafka", "bootstrap servers", "KAFKA_BOOTSTRAP_SERVERS", default=None),
    option("--topic", "topic of card swipes", "CC_SWIPE_TOPIC", default=DEFAULT_TOPIC),
    option(
        "--messages", "folder of Parquet messages, read instead of Kafka", default=None
    ),
    option("--max-messages", "most messages in one batch", type=int, default=None),
    option(
        "--messages-per-file",
        "most that a file of --messages holds",
        type=int,
        default=None,
    ),
    option(
        "--kafka-option",
        "a further option of Spark's Kafka source",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
)
TRIGGER = (
    option(
        "--interval",
        "time per batch",
        "STREAMING_TRIGGER_INTERVAL",
        default=PROCESSING_TIME_TRIGGER.interval,
    ),
    flag_option(
        "--drain", "clear the backlog and end, instead of running until stopped"
    ),
)


def build_message_source(args: Namespace) -> MessageSource:
    """Build a message source from the ``SOURCE`` options, with credentials from the environment."""
    if args.messages:
        source = MessageFolder(args.messages, messages_per_file=args.messages_per_file)
    elif args.kafka:
        jaas_config = os.environ.get("PAYSTRATA_KAFKA_JAAS_CONFIG")
        auth_options = {"kafka.sasl.jaas.config": jaas_config} if jaas_config else {}
        source = KafkaTopic(
            args.kafka, args.topic, auth_options | dict(args.kafka_option)
        )
    else:
        raise SystemExit("give --kafka or --messages")
    return source.limited(args.max_messages) if args.max_messages else source


def build_trigger(args: Namespace) -> Trigger:
    """Build a streaming trigger from the ``TRIGGER`` options."""
    return Trigger(args.interval, args.drain)


def build_database(args: Namespace) -> Database | None:
    """Build the JDBC target from ``DATABASE``, if set, with credentials from the environment."""
    env_vars = {
        "user": "PAYSTRATA_DATABASE_USER",
        "password": "PAYSTRATA_DATABASE_PASSWORD",
    }
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(args.url, credentials) if args.url else None
