"""Payment test data. All cards, accounts, names and malformed messages are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from paystrata.schemas import (
    MESSAGE_ENVELOPE,
    SWIPE_PAYLOAD,
    TRANSFER_RECORD,
    with_fields,
)

_TEXT, _TIME = StringType(), TimestampType()
_AUDIT_FIELDS = {"_ingestion_timestamp": _TIME, "_layer": _TEXT, "_pipeline": _TEXT}

SCHEMAS = {
    "upi_transactions": with_fields(
        TRANSFER_RECORD, _source_file=_TEXT, **_AUDIT_FIELDS
    ),
    "cc_swipes": with_fields(
        SWIPE_PAYLOAD,
        event_time=_TIME,
        kafka_timestamp=_TIME,
        partition=IntegerType(),
        offset=LongType(),
        **_AUDIT_FIELDS,
        event_date=DateType(),
    ),
    "upi_files": with_fields(
        StructType(), file_name=_TEXT, landed_at=_TIME, body=_TEXT
    ),
    "card_messages": MESSAGE_ENVELOPE,
    "card_disputes": with_fields(
        StructType(),
        dispute_id=LongType(),
        event_id=_TEXT,
        opened_at=_TIME,
        reason=_TEXT,
    ),
    "banks": with_fields(StructType(), bank_code=_TEXT, bank_name=_TEXT),
    "merchant_categories": with_fields(StructType(), mcc=_TEXT, sector=_TEXT),
}

MARCH_TIMESTAMP = datetime(2024, 3, 16, tzinfo=UTC)
APRIL_TIMESTAMP = datetime(2024, 4, 3, 20, tzinfo=UTC)


def minutes_after(minutes: float, start: datetime = MARCH_TIMESTAMP) -> datetime:
    return start + timedelta(minutes=minutes)


def make_transfer_record(txn_id: str | None = "T1", **fields: object) -> dict:
    """Build a valid transfer record as it appears in a landing file."""
    return {
        "txn_id": txn_id,
        "amount": 10.0,
        "status": "SUCCESS",
        "category": "P2P",
        "sender_bank": "BANK_A",
        "receiver_bank": "BANK_B",
        "timestamp": "2024-03-16T10:00:00",
        "batch_date": "2024-03-16",
        "sender_vpa": "ann@a",
        "receiver_vpa": "bob@b",
        **fields,
    }


def transfer(txn_id: str | None = "T1", **fields: object) -> dict:
    """Build a valid bronze transfer row."""
    lineage = {
        "_source_file": "file:/in/a.json",
        "_layer": "bronze",
        "_pipeline": "upi_batch",
    }
    return make_transfer_record(
        txn_id, **{"_ingestion_timestamp": MARCH_TIMESTAMP, **lineage, **fields}
    )


def make_swipe_payload(event_id: str | None = "E1", **fields: object) -> dict:
    """Build a valid swipe message payload."""
    return {
        "event_id": event_id,
        "event_time": APRIL_TIMESTAMP.isoformat(),
        "card_token": "tok_1",
        "card_type": "CREDIT",
        "last_four": "0001",
        "cardholder_name": "Test Holder",
        "merchant_name": "Shop",
        "merchant_id": "M1",
        "mcc": "5411",
        "amount": 10.0,
        "currency": "USD",
        "pos_entry_mode": "CHIP",
        "country": "US",
        "city": "Town",
        "is_declined": False,
        "fraud_score": 0.1,
        **fields,
    }


def swipe(event_id: str | None = "E1", **fields: object) -> dict:
    """Build a valid bronze swipe row."""
    event_time = fields.get("event_time", MARCH_TIMESTAMP)
    bronze_fields = {
        "event_time": event_time,
        "event_date": event_time and event_time.date(),
        "kafka_timestamp": event_time or MARCH_TIMESTAMP,
        "partition": 0,
        "offset": 0,
        "_ingestion_timestamp": MARCH_TIMESTAMP,
        "_layer": "bronze",
        "_pipeline": "cc_stream",
    }
    return make_swipe_payload(event_id, **bronze_fields | fields)


def make_kafka_message(
    offset: int,
    value: dict | bytes | None,
    timestamp: datetime = APRIL_TIMESTAMP,
    partition: int = 0,
) -> dict:
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    envelope = {
        "topic": "swipes",
        "partition": partition,
        "offset": offset,
        "timestampType": 0,
    }
    return {"value": encoded, "timestamp": timestamp, **envelope}


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_extract(extract_dir: Path, tables: Mapping[str, Iterable[dict]]) -> Path:
    """Write an extract as one Parquet file per table. Omitted tables are written empty."""
    extract_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pyarrow.parquet.write_table(
            _to_arrow_table(name, tables.get(name, [])), extract_dir / f"{name}.parquet"
        )
    return extract_dir


def send(topic_dir: Path, messages: Iterable[dict]) -> None:
    """Write messages to a new Parquet file in a topic directory."""
    topic_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(topic_dir.iterdir())):04}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pyarrow.parquet.write_table(
        _to_arrow_table("card_messages", messages), topic_dir / f".{file_name}"
    )
    (topic_dir / f".{file_name}").rename(topic_dir / file_name)


def land(landing_dir: Path, file_name: str, body: object) -> None:
    """Write a file to a landing directory, serializing a non-string body as JSON."""
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(
        body if isinstance(body, str) else json.dumps(body)
    )


class EdgeCaseFeeds:
    """Generates small tables with the skew and data quality problems of real feeds.

    Each key has a hot value covering over a third of the rows. Timestamps are coarse, so ties and
    exact window boundaries are common. Every field is sometimes null, padded or non-finite.
    """

    BROKEN_MESSAGES = (
        None,
        b"",
        b" \n",
        b"{}",
        b"[]",
        b'[{"event_id": "X"}]',
        b"7",
        b"null",
    )
    BROKEN_MESSAGES += (b"plain text", b'{"event_id": "cut', b"\xc3(\xa0\xa1")

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        swipes = [
            self._bronze_swipe(offset)
            for offset in range(8000, 8700)
            if offset % 97 > 2
        ]
        transfers = [self._bronze_transfer() for _ in range(700)]
        reingested = [
            row | {"_ingestion_timestamp": minutes_after(20_000)}
            for row in transfers[::7]
        ]
        return {
            "cc_swipes": swipes,
            "upi_transactions": transfers + transfers[::11] + reingested,
            "card_messages": [
                self._message(index) for index in range(360) if index % 50 != 7
            ],
            "upi_files": [self._file(index) for index in range(30)],
            "card_disputes": [
                self._dispute(dispute_id, swipes) for dispute_id in range(150)
            ],
            "banks": [
                {"bank_code": f"BANK_{code}", "bank_name": code} for code in "AB"
            ],
            "merchant_categories": [{"mcc": "5411", "sector": "Food"}],
        }

    def _any(self, *choices: object) -> object:
        """Sample a value: the first choice over a third of the time, and occasionally None."""
        draw = self.random.random()
        return (
            None
            if draw < 0.03
            else choices[0] if draw < 0.4 else self.random.choice(choices)
        )

    def _time(self) -> datetime:
        day = self.random.choice([0, 0, 1, 2, 7, 8, 9, 10])
        minute = self.random.choice([0, 0, 2, 4, 10, 30, 60, 61, 120, 1410, 1438])
        return minutes_after(1440 * day + minute)

    def _key(self, prefix: str) -> str | None:
        if self.random.random() < 0.1:
            return self._any(f"{prefix}0", f" {prefix}0 ", "", "  ", f"{prefix}é\t")
        return f"{prefix}{self.random.randrange(1500)}"

    def _amount(self, *typical_amounts: float, finite: bool) -> float | None:
        if self.random.random() < 0.85:
            return self._any(*typical_amounts)
        edge_cases = [
            0.0,
            -0.0,
            -5.0,
            0.004,
            0.999,
            1.005,
            10000.004,
            10000.005,
            7654321.09,
        ]
        return self.random.choice(
            edge_cases if finite else [*edge_cases, math.nan, math.inf, -math.inf]
        )

    def _record(self, finite: bool) -> dict:
        time = self._time()
        accounts = ["hub@a", "é@b", *[f"u{n}@c" for n in range(7)]]
        timestamp_variants = [
            time.isoformat(),
            f"{time:%F %T}",
            f"{time:%FT%T}.000Z",
            f"{time:%FT%T}+05:30",
        ]
        banks = ("BANK_A", " bank_b", "Bank_A ", "BANK_Z", "\tBANK_A")
        return make_transfer_record(
            self._key("T"),
            amount=self._amount(4000.0, 2500.5, 12000.0, finite=finite),
            status=self._any(
                "SUCCESS", " failed", "FAILED", "Pending ", "REVERSED", "\xa0FAILED"
            ),
            category=self._any("P2P", "café", " Food"),
            sender_bank=self._any(*banks),
            receiver_bank=self._any(*reversed(banks)),
            timestamp=self._any(
                *timestamp_variants * 4, f"{time:%F}", "N/A", "2024-02-30T10:00:00"
            ),
            batch_date=self._any(f"{time:%F}", f"{time:%F}", "2024-03-27"),
            sender_vpa=self._any(*accounts),
            receiver_vpa=self._any(*accounts[1:], *accounts[:1] * 3),
            device_id=self._any("stock", "d1", "d2"),
            note=self._any(None, 'a "quoted"\nline', "किराया 🙂", " "),
        )

    def _bronze_transfer(self) -> dict:
        lineage = {"_source_file": f"file:/in/{self._any(*'abc')}.json"}
        return transfer(
            **self._record(False), **lineage, _ingestion_timestamp=self._time()
        )

    def _payload(self, finite: bool) -> dict:
        scores = [0.1, 0.0005, 0.6, 0.7499, 0.75, 0.9, 1.7, -0.2, self.random.random()]
        amounts = [20.0, 20.0, 21.5, round(self.random.uniform(15, 25), 2)]
        return make_swipe_payload(
            self._key("E"),
            card_token=self._any(
                "tok_hot", "", "TOK_HOT", *[f"tok_{n}" for n in range(12)]
            ),
            card_type=self._any("CREDIT", " debit", "Credit "),
            merchant_id=self._any("M_hot", "M1", "M2", "Mé"),
            merchant_name=self._any("Shop", "Shop", "SHOP"),
            mcc=self._any("5411", "0742"),
            amount=self._amount(
                *amounts[:: self.random.choice([1, -1])], finite=finite
            ),
            currency=self._any("USD", "USD", "usd", "EUR"),
            terminal_id=self._any("t1", "t2", "t3"),
            pos_entry_mode=self._any("CHIP", "swipe ", "ECOMMERCE", "MANUAL"),
            country=self._any("US", "DE"),
            city=self._any("Town", "Town", "City"),
            response_code=self._any("00", "05", "5"),
            is_declined=self._any(False, False, True, True),
            fraud_score=self._any(*scores if finite else [*scores, math.nan]),
            network_latency_ms=self._any(
                40, 0, -3, 2**31 - 1, self.random.randrange(900)
            ),
        )

    def _bronze_swipe(self, offset: int) -> dict:
        event_time = self._time()
        arrival_time = minutes_after(
            self.random.choice([0, 0, 0.5, 1, 60, 1440, -2]), event_time
        )
        bronze_fields = {
            "event_time": self._any(event_time),
            "kafka_timestamp": arrival_time,
            "_ingestion_timestamp": minutes_after(15, arrival_time),
            "partition": offset // 350 % 2,
            "offset": offset,
        }
        return swipe(**self._payload(False) | bronze_fields)

    def _message(self, index: int) -> dict:
        arrival_time = minutes_after(index // 6 * 10, APRIL_TIMESTAMP)
        lag_minutes = self.random.choice(
            [0, 0, 0, 5, 10, 30, 60, -60, 60.01, -61, 20_000]
        )
        payload = self._payload(True) | {
            "wallet_provider": self._any("tapper", " Pay ")
        }
        payload["event_time"] = self._any(
            *[minutes_after(-lag_minutes, arrival_time).isoformat()] * 20, "N/A"
        )
        type_mismatches = [
            {"amount": "12.50"},
            {"amount": "Rs 4"},
            {"is_declined": "true"},
            {"mcc": 5411},
        ]
        type_mismatches += [
            {"network_latency_ms": 1.5},
            {"network_latency_ms": 2**31},
            {"fraud_score": [1]},
        ]
        if index % 9 == 0:
            payload |= type_mismatches[index // 9 % len(type_mismatches)]
        if index % 16 == 5:
            payload = self.BROKEN_MESSAGES[index // 16 % len(self.BROKEN_MESSAGES)]
        return make_kafka_message(8690 + index // 2, payload, arrival_time, index % 2)

    def _file(self, index: int) -> dict:
        rows = [self._record(True) for _ in range(120 if index == 12 else 6)]
        extra_fields = {
            "fee": 1.0,
            "n": 2,
            "app": {"os": {"v": 1e30}, "x": None},
            "tags": [{"a": 1}],
        }
        edge_case_bodies = [
            "",
            " \n",
            "[]",
            json.dumps(rows)[:-9],
            json.dumps(rows[0], indent=2),
            "\n\n".join(map(json.dumps, rows)),
            json.dumps([*rows, rows[0] | extra_fields]),
            json.dumps(
                [
                    rows[0] | {"amount": "250.5"},
                    rows[1] | {"amount": "Rs 4", "note": True},
                ]
            ),
        ]
        edge_case_names = {9: "upi.json.tmp", 10: "UPI.JSON", 11: "_a b+c%20:é.json"}
        return {
            "file_name": edge_case_names.get(index, f"upi_{index}.json"),
            "landed_at": minutes_after(index * 7 % 12 * 45, APRIL_TIMESTAMP),
            "body": (
                edge_case_bodies[index]
                if index < len(edge_case_bodies)
                else json.dumps(rows, ensure_ascii=False)
            ),
        }

    def _dispute(self, dispute_id: int, swipes: list[dict]) -> dict:
        disputed_swipe = self.random.choice(swipes)
        is_recent = disputed_swipe["kafka_timestamp"] > minutes_after(2000)
        return {
            "dispute_id": dispute_id,
            "event_id": self._any(
                disputed_swipe["event_id"], disputed_swipe["event_id"], "unknown"
            ),
            "opened_at": minutes_after(
                self.random.randrange(4000), disputed_swipe["kafka_timestamp"]
            ),
            "reason": self._any(
                "FRAUD" if is_recent else "DUPLICATE", "fraud", "NOT_RECEIVED"
            ),
        }
