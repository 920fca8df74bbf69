"""Check each exact report, audit and signal against hand-calculated results on synthetic payments.

The cases cover boundary conditions: exact thresholds, tied timestamps and null grouping keys.
"""

import hashlib
import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from paystrata.catalog import QUERIES
from tests.feeds import (
    make_kafka_message,
    minutes_after,
    make_transfer_record,
    swipe,
    transfer,
    write_extract,
)
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.slow

SECOND, HOUR, DAY = 1 / 60, 60, 1440
SATURDAY = date(2024, 3, 16)
SUNDAY = date(2024, 3, 17)
MONDAY = date(2024, 3, 11)
DECLINED = {"is_declined": True}
FAILED = {"status": " failed"}


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_card_swipe(event_id, at=0, **fields):
    return swipe(
        event_id, **{"event_time": at if at is None else minutes_after(at), **fields}
    )


def make_upi_transfer(txn_id, at=0, accounts="ab", **fields):
    vpa_fields = dict(zip(("sender_vpa", "receiver_vpa"), accounts))
    return transfer(
        txn_id, timestamp=minutes_after(at).isoformat(), **vpa_fields, **fields
    )


def cards(*rows, **extra_tables):
    return {"cc_swipes": rows, **extra_tables}


def make_upi_tables(*rows, **extra_tables):
    return {"upi_transactions": rows, **extra_tables}


def disputes(*disputed_events, reason="FRAUD"):
    return [
        {
            "dispute_id": dispute_id,
            "event_id": event_id,
            "opened_at": minutes_after(at),
            "reason": reason,
        }
        for dispute_id, (event_id, at) in enumerate(disputed_events)
    ]


def files(**bodies):
    file_records = [
        {"file_name": f"{name}.json", "body": body} for name, body in bodies.items()
    ]
    return {
        "upi_files": [
            record | {"landed_at": minutes_after(0)} for record in file_records
        ]
    }


def make_ingestion_fields(at):
    return {"_ingestion_timestamp": minutes_after(at)}


def lot(event_id):
    return hashlib.sha256(f"review:{event_id}".encode()).digest()


REVIEW_ORDER = sorted(map(str, range(25)), key=lot)

CASES = {
    "bank_corridors": Case(
        make_upi_tables(
            make_upi_transfer("A"),
            make_upi_transfer("B", **FAILED),
            make_upi_transfer("C", amount=math.nan),
            make_upi_transfer("D", receiver_bank=None),
            banks=[{"bank_code": "BANK_B", "bank_name": "Bee"}],
        ),
        "receiver_name txn_count failed_count moved_amount sender_share",
        [(None, 1, 0, 10.0, 0.25), ("Bee", 3, 1, 10.0, 0.75)],
    ),
    "bank_net_positions": Case(
        make_upi_tables(
            make_upi_transfer("A", DAY - SECOND, amount=1.1),
            make_upi_transfer(
                "B", DAY, amount=3.3, sender_bank="bank_b", receiver_bank="BANK_A"
            ),
            make_upi_transfer("own", receiver_bank="BANK_A"),
            make_upi_transfer("failed", **FAILED),
        ),
        "event_date net_amount running_net",
        [(SATURDAY, -1.1, -1.1), (SUNDAY, 3.3, 2.2)],
        "bank = 'BANK_A'",
    ),
    "bank_outage_episodes": Case(
        make_upi_tables(
            *[
                make_upi_transfer(f"bad {h} {n}", h * HOUR, **FAILED)
                for h in (23, 24, 26, 27)
                for n in range(3)
            ],
            *[make_upi_transfer(f"half {n}", 24 * HOUR) for n in range(3)],
            *[make_upi_transfer(f"most {n}", 27 * HOUR) for n in range(4)],
        ),
        "hours txn_count failed_count",
        [(1, 3, 3), (2, 9, 6)],
    ),
    "category_trend": Case(
        make_upi_tables(
            make_upi_transfer("A"),
            make_upi_transfer("B", 6 * DAY),
            make_upi_transfer("C", 7 * DAY, amount=30),
            make_upi_transfer("D", 7 * DAY, category=None),
        ),
        "amount_7d day_share week_ratio",
        [(10.0, 0.25, None), (10.0, 1.0, None), (20.0, 1.0, None), (40.0, 0.75, 3.0)],
    ),
    "payer_retention": Case(
        make_upi_tables(
            make_upi_transfer("A"),
            make_upi_transfer("B", 2 * DAY - SECOND, "cb"),
            make_upi_transfer("C", 9 * DAY),
            make_upi_transfer("D", 2 * DAY, **FAILED),
        ),
        "cohort_week weeks_since active_payers retention",
        [(MONDAY, 0, 2, 1.0), (MONDAY, 2, 1, 0.5)],
    ),
    "top_merchants": Case(
        cards(
            *[make_card_swipe(name, merchant_id=name) for name in "fedcbaZ"],
            make_card_swipe("g", merchant_id="f"),
        ),
        "position merchant_id sector spend_share",
        [
            (1, "f", "UNKNOWN", 0.25),
            *[(rank, name, "UNKNOWN", 0.125) for rank, name in enumerate("Zabc", 2)],
        ],
    ),
    "merchant_scorecard": Case(
        cards(
            make_card_swipe("A", 5, merchant_name="Tied"),
            make_card_swipe(
                "B", 5, merchant_name="Latest", card_token=None, **DECLINED
            ),
            make_card_swipe("C", 9, merchant_name=None, fraud_score=0.9),
            make_card_swipe("D", None, merchant_name="Undated"),
            card_disputes=disputes(("A", 9), ("A", 10), ("unknown", 9)),
        ),
        "merchant_name card_count decline_rate flagged_rate high_risk_count disputed_count",
        [("Latest", 1, 0.25, 0.5, 1, 1)],
    ),
    "merchant_history": Case(
        cards(
            make_card_swipe("A"),
            make_card_swipe("B", city="City"),
            make_card_swipe("C", 1),
            make_card_swipe("D", 2, mcc=None),
            make_card_swipe("E", 3),
        ),
        "version city swipe_count is_current",
        [(1, "Town", 1, False), (2, "City", 1, False), (3, "Town", 2, True)],
    ),
    "dispute_maturity": Case(
        cards(
            make_card_swipe("A"),
            make_card_swipe("B"),
            make_card_swipe("calm week", 2 * DAY),
            card_disputes=disputes(("A", 2 * DAY), ("A", 3 * DAY)),
        ),
        "week_swipes days_after newly_disputed dispute_rate is_final",
        [
            *[(1, 0, 0, 0.0, True), (1, 1, 0, 0.0, False)],
            *[
                (2, 0, 0, 0.0, True),
                (2, 1, 0, 0.0, True),
                (2, 2, 1, 0.5, True),
                (2, 3, 0, 0.5, False),
            ],
        ],
    ),
    "card_spend_rollup": Case(
        cards(
            make_card_swipe("A", amount=0.1),
            make_card_swipe("B", amount=0.2, city=None),
            make_card_swipe("C", **DECLINED),
        ),
        "level city card_count total_amount",
        [
            *[("city", None, 1, 0.2), ("city", "Town", 1, 0.1)],
            *[("country", None, 1, 0.3), ("currency", None, 1, 0.3)],
        ],
    ),
    "decline_reason_mix": Case(
        cards(
            *[
                make_card_swipe(str(n), response_code=code, **DECLINED)
                for n, code in enumerate(["05", "05", "5", None])
            ],
            make_card_swipe("approved", response_code="05"),
        ),
        "response_code share_of_declines share_of_swipes",
        [(None, 0.25, 0.2), ("05", 0.5, 0.4), ("5", 0.25, 0.2)],
    ),
    "latency_percentiles": Case(
        cards(
            *[
                make_card_swipe(str(ms), network_latency_ms=ms)
                for ms in [None, *range(-1, 20)]
            ]
        ),
        "swipe_count p50_ms p95_ms p99_ms mean_ms",
        [(20, 9, 18, 19, 9.5)],
    ),
    "table_checks": Case(
        cards(
            make_card_swipe("A"),
            make_card_swipe("A", offset=1),
            make_card_swipe(None),
            make_card_swipe(None),
            make_card_swipe("B", mcc=None),
        ),
        "table_name rule checked_rows failing_rows",
        [
            ("bronze_cards", "not_null", 5, 2),
            ("bronze_cards", "unique", 5, 2),
            ("silver_cards", "relationship", 2, 1),
        ],
        "not passed",
    ),
    "column_profile": Case(
        make_upi_tables(
            *[
                make_upi_transfer("A", amount=amount, note=note)
                for amount, note in [(0.0, ""), (-0.0, "  "), (None, None)]
            ],
            *[
                make_upi_transfer("A", amount=math.nan, note=note)
                for note in ["😀😀 ", "\tx"]
            ],
        ),
        "column_name null_count distinct_count blank_count padded_count max_length",
        [("amount", 1, 2, None, None, None), ("note", 1, 4, 2, 1, 3)],
        "row_count > 0 and column_name in ('amount', 'note')",
    ),
    "upi_file_audit": Case(
        files(a="[]", b=" ", c='{"é":1}\n\n{}\n{}', d="[{},{}]", e="[{}", f="{}"),
        "shape body_bytes records_loaded records_skipped",
        [
            *[("array", 2, 0, 0), ("array", 7, 2, 0), ("empty", 1, 0, 0)],
            *[("lines", 15, 1, 2), ("object", 2, 1, 0), ("unreadable", 3, 0, 0)],
        ],
    ),
    "upi_schema_discovery": Case(
        files(
            a='{"top":2.0,"app":{"v":2.0}}',
            b='[{"app":{"v":2,"os":{"n":1e2}}},{"app":{"v":2}}]',
        ),
        "field_path json_type record_count file_count",
        [
            *[
                ("app", "object", 3, 2),
                ("app.os", "object", 1, 1),
                ("app.os.n", "fraction", 1, 1),
            ],
            *[
                ("app.v", "fraction", 1, 1),
                ("app.v", "integer", 2, 1),
                ("top", "fraction", 1, 1),
            ],
        ],
    ),
    "card_payload_fields": Case(
        {
            "card_messages": [
                make_kafka_message(0, {"mcc": 1, "trace": {"ms": 2.0}}),
                make_kafka_message(1, b'{"a":1} x'),
            ]
        },
        "field json_type is_ingested",
        [
            ("mcc", "integer", True),
            ("trace", "object", False),
            ("trace.ms", "fraction", False),
        ],
    ),
    "bronze_upi_schema_guard": Case(
        files(
            a=json.dumps(make_transfer_record(note=None)),
            b=json.dumps(make_transfer_record(fee=None)),
        ),
        "verdict fields rows_appended",
        [("accepted", None, 1), ("new_column", "fee", 0)],
    ),
    "layer_reconciliation": Case(
        make_upi_tables(
            make_upi_transfer(None, amount=None),
            make_upi_transfer("A", amount=0.999),
            make_upi_transfer("A", amount=1.0),
            make_upi_transfer(
                " A", amount=math.nan, batch_date=None, **make_ingestion_fields(1)
            ),
        ),
        "day missing_key_rows bad_amount_rows duplicate_rows silver_rows",
        [(None, 0, 0, 1, 0), ("2024-03-16", 1, 1, 0, 1)],
    ),
    "redelivery_conflicts": Case(
        make_upi_tables(
            *[
                make_upi_transfer("same"),
                make_upi_transfer("same", amount=10.004, status="success "),
            ],
            *[
                make_upi_transfer("A"),
                make_upi_transfer("A ", amount=10.005),
                make_upi_transfer("B"),
                make_upi_transfer("B", status=None),
            ],
        ),
        "business_key amount_versions outcome_versions max_amount",
        [("A", 2, 1, 10.01), ("B", 1, 2, 10.0)],
    ),
    "upi_pending_settlements": Case(
        make_upi_tables(
            *[make_upi_transfer(txn_id, status="PENDING") for txn_id in "AB"],
            make_upi_transfer("A", **FAILED, **make_ingestion_fields(2)),
            make_upi_transfer("A", **make_ingestion_fields(3)),
            make_upi_transfer("B", amount=0.5, **make_ingestion_fields(1)),
        ),
        "txn_id settled_status waited_seconds",
        [("A", "FAILED", 120.0), ("B", None, None)],
    ),
    "txn_hash_collisions": Case(
        make_upi_tables(
            make_upi_transfer("T0019468"),
            make_upi_transfer(" T0019468"),
            make_upi_transfer("T0048286"),
            make_upi_transfer("T1"),
            make_upi_transfer("T1"),
        ),
        "txn_id ids_sharing",
        [("T0019468", 2), ("T0048286", 2)],
    ),
    "card_offset_gaps": Case(
        cards(
            *[
                make_card_swipe("A", offset=offset)
                for offset in (8190, 8191, 8192, 8194)
            ],
            make_card_swipe("A", partition=1, offset=8193),
            card_messages=[
                make_kafka_message(8194, None),
                make_kafka_message(20_000, None),
            ],
        ),
        "partition first_missing last_missing missing_count",
        [(0, 8193, 8193, 1), (0, 8195, 19_999, 11_805)],
    ),
    "late_arrival_report": Case(
        cards(
            *[
                make_card_swipe("A", at, kafka_timestamp=minutes_after(0))
                for at in (None, 1, 0, -1, -HOUR, -DAY)
            ]
        ),
        "max_delay_seconds delay_band old_day_rows",
        [
            *[(None, "unknown", 0), (-60.0, "future", 0), (0.0, "minute", 0)],
            *[(60.0, "hour", 1), (3600.0, "day", 1), (86_400.0, "longer", 1)],
        ],
    ),
    "gold_day_completeness": Case(
        make_upi_tables(
            *[
                make_upi_transfer(str(at), **make_ingestion_fields(at))
                for at in (-1, DAY - SECOND, DAY, 3 * DAY)
            ]
        ),
        "days_late added_count completeness",
        [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)],
    ),
    "feed_silences": Case(
        cards(
            make_card_swipe("A"),
            make_card_swipe("A", 15),
            make_card_swipe("A", 15),
            make_card_swipe("A", 30 + SECOND),
        ),
        "source silent_seconds",
        [("card_topic", 901.0)],
    ),
    "card_ingest_backlog": Case(
        cards(
            make_card_swipe("A", 14, **make_ingestion_fields(45)),
            make_card_swipe("B", 100, **make_ingestion_fields(101)),
        ),
        "backlog arrived_count ingested_count max_wait_seconds",
        [
            (0, 0, 1, 1860.0),
            (0, 1, 1, 60.0),
            (1, 0, 0, None),
            (1, 0, 0, None),
            (1, 1, 0, None),
        ],
    ),
    "feed_drift": Case(
        make_upi_tables(
            make_upi_transfer("A"),
            make_upi_transfer("B", 7 * DAY, category=None),
            make_upi_transfer("C", 15 * DAY),
        ),
        "baseline_count new_values stability_index",
        [(1, 1, round(math.log(3), 6))],
        "field = 'category'",
    ),
    "card_velocity": Case(
        cards(
            make_card_swipe("A", **DECLINED),
            make_card_swipe("B", DAY - 10, merchant_id="M2", currency=None),
            *[
                make_card_swipe("C", DAY),
                make_card_swipe("D", DAY),
                make_card_swipe("E", DAY + SECOND),
            ],
        ),
        "event_id swipes_10m swipes_24h declines_24h merchants_24h amount_24h",
        [("C", 1, 2, 1, 2, 10.0), ("D", 1, 2, 1, 2, 10.0), ("E", 2, 3, 0, 2, 20.0)],
        "event_id > 'B'",
    ),
    "card_country_hops": Case(
        cards(
            *[
                make_card_swipe("A"),
                make_card_swipe("B", country="DE"),
                make_card_swipe("C", HOUR),
            ],
            make_card_swipe("online", 1, pos_entry_mode="ECOMMERCE"),
            make_card_swipe("too late", 2 * HOUR + SECOND, country="DE"),
        ),
        "event_id previous_event_id gap_seconds",
        [("B", "A", 0.0), ("C", "B", 3600.0)],
    ),
    "card_double_charges": Case(
        cards(
            *[
                make_card_swipe(event_id, at, currency=None)
                for event_id, at in zip("ABCDE", [0, 0, 2, 4, 6 + SECOND])
            ],
            make_card_swipe("declined", 5, currency=None, **DECLINED),
            make_card_swipe("in dollars", 5),
        ),
        "event_id original_event_id seconds_after",
        [("B", "A", 0.0), ("C", "A", 120.0), ("D", "A", 240.0)],
    ),
    "card_amount_outliers": Case(
        cards(
            *[
                make_card_swipe(str(n), mcc=None, amount=amount)
                for n, amount in enumerate([9.9] * 9 + [10, *[10.1] * 8])
            ],
            *[
                make_card_swipe("at", mcc=None, amount=11.0),
                make_card_swipe("above", mcc=None, amount=11.01),
            ],
        ),
        "event_id median_amount median_deviation",
        [("above", 10.0, 0.1)],
    ),
    "compromised_merchants": Case(
        cards(
            *[
                make_card_swipe(
                    f"fraud {token}", 7 * DAY, card_token=token, merchant_id="M2"
                )
                for token in "abc"
            ],
            *[
                make_card_swipe(token, at, card_token=token)
                for token, at in zip("abcd", [0, 1, -SECOND, 1])
            ],
            card_disputes=disputes(*[(f"fraud {token}", 8 * DAY) for token in "aabc"]),
        ),
        "merchant_id exposed_cards all_cards",
        [("M1", 2, 4)],
    ),
    "fraud_threshold_sweep": Case(
        cards(
            *[
                make_card_swipe(event_id, fraud_score=score)
                for event_id, score in zip("ABC", [0.35, math.nan, None])
            ],
            make_card_swipe("D", fraud_score=1.0, **DECLINED),
            card_disputes=disputes(("A", 1), ("A", 2), ("C", 1), ("D", 1)),
        ),
        "threshold_pct flagged_count caught_count missed_count",
        [(35, 2, 1, 1), (40, 1, 0, 2)],
        "threshold_pct in (35, 40)",
    ),
    "review_sample": Case(
        cards(*[make_card_swipe(event_id, None) for event_id in REVIEW_ORDER[::-1]]),
        "draw_order event_id weight",
        [(rank, event_id, 1.25) for rank, event_id in enumerate(REVIEW_ORDER[:20], 1)],
    ),
    "upi_retry_matching": Case(
        make_upi_tables(
            *[
                make_upi_transfer("A", **FAILED),
                make_upi_transfer("at once"),
                make_upi_transfer("Y", 30),
                make_upi_transfer("X", 30),
            ],
            *[
                make_upi_transfer("B", 40, **FAILED),
                make_upi_transfer("too late", 70 + SECOND),
                make_upi_transfer("other", 41, amount=11.0),
            ],
        ),
        "txn_id retry_txn_id retry_seconds",
        [("A", "X", 1800.0), ("B", None, None)],
    ),
    "upi_split_transfers": Case(
        make_upi_tables(
            *[
                make_upi_transfer(txn_id, at, amount=4000)
                for txn_id, at in zip("ABCD", [0, DAY, DAY, 2 * DAY + SECOND])
            ],
            *[
                make_upi_transfer(f"even {amount}", 0, "cb", amount=amount)
                for amount in (2000, 3000, 5000)
            ],
        ),
        "txn_id window_count window_amount",
        [("B", 3, 12_000.0), ("C", 3, 12_000.0)],
    ),
    "upi_pass_through_accounts": Case(
        make_upi_tables(
            *[
                make_upi_transfer("out", 0, "ax", amount=2e4),
                make_upi_transfer("in", 1, "ya", amount=2e4),
            ],
            make_upi_transfer("one rupee", 2, "ax", amount=1),
            *[
                make_upi_transfer("mule in", 0, "ym", amount=2e4),
                make_upi_transfer("mule out", 1, "mx", amount=18_000),
            ],
            *[
                make_upi_transfer("tie in", 0, "yt", amount=2e4),
                make_upi_transfer("tie out", 0, "tx", amount=2e4),
            ],
        ),
        "account forwarded_share",
        [("m", 0.9)],
    ),
}


@pytest.fixture(scope="module")
def worked_out(spark, tmp_path_factory):
    """Run all cases concurrently and return their futures, keyed by query name."""
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        case = CASES[name]
        result_df = QUERIES[name](
            spark, str(write_extract(cases_dir / name, case.tables))
        )
        return collect_sorted_tuples(
            result_df.filter(case.where), *case.columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_results(worked_out, name):
    assert worked_out[name].result() == CASES[name].expected
