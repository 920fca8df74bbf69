"""Tests for ingesting transfer files into bronze. The malformed files are synthetic."""

import json

import pytest

from paystrata.functions.text import extract_file_name
from paystrata.plans.ingest import ingest_compatible_files, ingest_transfers
from paystrata.schemas import TRANSFER_RECORD, amount_as_text
from paystrata.session import overriding
from paystrata.sources.lake import transfers_table
from paystrata.sources.landing import parse_records, read_files, read_records
from paystrata.sources.tables import SchemaMismatch
from paystrata.streaming.ingest import ingest_new_transfer_files, count_loaded_records
from paystrata.streaming.runner import DRAIN_TRIGGER
from tests.feeds import MARCH_TIMESTAMP, land, make_transfer_record
from tests.support import collect_sorted_tuples

FILE_FORMAT_SAMPLES = {
    "array.json": [
        make_transfer_record("A1"),
        make_transfer_record("A2", amount="250.5"),
    ],
    "object.json": make_transfer_record("O1"),
    "lines.json": "\n".join(
        json.dumps(make_transfer_record(txn_id)) for txn_id in ("L1", "L2")
    ),
    "cut short.json": json.dumps(
        [make_transfer_record("C1"), make_transfer_record("C2")]
    )[:-20],
    "empty.json": "",
    "none.json": [],
    "draft.json.tmp": [make_transfer_record("D1")],
}


@pytest.fixture
def bronze(spark, lake):
    return transfers_table(spark, lake.bronze)


def test_parses_each_file_as_one_document_from_directory_or_table(spark, landing):
    for file_name, content in FILE_FORMAT_SAMPLES.items():
        land(landing, file_name, content)
    expected = [
        ("array.json", "A1", "10.0"),
        ("array.json", "A2", "250.5"),
        ("cut short.json", None, None),
        ("lines.json", "L1", "10.0"),
        ("object.json", "O1", "10.0"),
    ]
    directory_df = read_records(spark, str(landing))
    table_df = parse_records(
        read_files(spark, str(landing)), amount_as_text(TRANSFER_RECORD)
    )
    assert (
        collect_sorted_tuples(
            directory_df, extract_file_name("_source_file"), "txn_id", "amount"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(table_df, "_source_file", "txn_id", "amount") == expected
    )


def test_bronze_keeps_all_fields_and_appends_duplicates(spark, lake, landing, bronze):
    land(landing, "a.json", [make_transfer_record(app={"os": "x"}, tags=["rent"])])
    assert [ingest_transfers(spark, str(landing), lake.bronze) for _ in range(2)] == [
        1,
        1,
    ]
    row = ("x", ["rent"], "bronze", "upi_batch")
    assert collect_sorted_tuples(
        bronze.read(), "app.os", "tags", "_layer", "_pipeline"
    ) == [row, row]


def test_rejects_new_field_unless_schema_evolution_is_enabled(
    spark, lake, landing, bronze
):
    land(landing, "a.json", [make_transfer_record("T1", amount=5)])
    ingest_transfers(spark, str(landing), lake.bronze)
    land(landing, "b.json", [make_transfer_record("T2", amount=5.25, fee=0.5)])
    with pytest.raises(SchemaMismatch, match="fee"):
        ingest_transfers(spark, str(landing), lake.bronze)
    assert bronze.read().count() == 1
    ingest_transfers(spark, str(landing), lake.bronze, widen=True)
    assert collect_sorted_tuples(bronze.read(), "txn_id", "fee") == [
        ("T1", None),
        ("T1", None),
        ("T2", 0.5),
    ]


def test_resumed_load_appends_only_missing_records(spark, lake, landing, bronze):
    land(landing, "a.json", [make_transfer_record("T1")])
    ingest_transfers(spark, str(landing), lake.bronze, now=MARCH_TIMESTAMP)
    land(landing, "b.json", [make_transfer_record("T1"), make_transfer_record("T2")])
    assert (
        ingest_transfers(
            spark, str(landing), lake.bronze, now=MARCH_TIMESTAMP, resume=True
        )
        == 2
    )
    assert collect_sorted_tuples(bronze.read(), "txn_id") == [("T1",), ("T1",), ("T2",)]


def test_incompatible_files_do_not_block_valid_files(spark, lake, landing, bronze):
    land(landing, "a.json", [make_transfer_record("T1", amount=5)])
    ingest_transfers(spark, str(landing), lake.bronze, TRANSFER_RECORD)
    land(
        landing,
        "b.json",
        [
            make_transfer_record("T2"),
            make_transfer_record("T3", tip=1, fee=None, note=3),
        ],
    )
    land(landing, "c.json", [make_transfer_record("T4", amount="5", note=3)])
    land(landing, "d.json", "[{")
    assert collect_sorted_tuples(
        ingest_compatible_files(read_files(spark, str(landing)), lake.bronze)
    ) == [
        ("a.json", "accepted", None, 1),
        ("b.json", "new_column", "fee,tip", 0),
        ("c.json", "changed_type", "amount,note", 0),
        ("d.json", "unreadable", None, 0),
    ]
    assert collect_sorted_tuples(bronze.read(), "txn_id", "amount") == [("T1", 5.0)] * 2


def test_streaming_load_ingests_each_file_once(spark, lake, landing, bronze):
    def ingest_and_count():
        return count_loaded_records(
            ingest_new_transfer_files(spark, str(landing), lake.bronze, DRAIN_TRIGGER)
        )

    land(landing, "a.json", [make_transfer_record("T1"), make_transfer_record("T1")])
    assert [ingest_and_count(), ingest_and_count()] == [2, 0]
    land(landing, "b.json", [make_transfer_record("T1")])
    assert ingest_and_count() == 1
    assert bronze.read().count() == 3


def test_loaded_record_count_includes_all_micro_batches(spark, lake, landing):
    for file_index in range(4):
        land(
            landing,
            f"{file_index}.json",
            [make_transfer_record(), make_transfer_record()],
        )
    with overriding(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        run = ingest_new_transfer_files(
            spark, str(landing), lake.bronze, DRAIN_TRIGGER, files_per_batch=1
        )
    assert count_loaded_records(run) == 8


def test_batch_and_streaming_loads_store_same_fields_and_values(
    spark, lake, landing, bronze
):
    def ingest_new_files(**options):
        ingest_new_transfer_files(
            spark, str(landing), lake.bronze, DRAIN_TRIGGER, **options
        )

    land(
        landing,
        "a.json",
        [make_transfer_record("T1", amount="Rs 40", fee=1, app={"os": "x"})],
    )
    ingest_new_files()
    land(
        landing,
        "b.json",
        [make_transfer_record("T2", fee=0.5, app={"v": 2}, tags=["rent"])],
    )
    with pytest.raises(Exception, match="no place for"):
        ingest_new_files()
    ingest_new_files(widen=True)
    ingest_transfers(spark, str(landing), lake.silver)
    batch_table = transfers_table(spark, lake.silver)
    assert sorted(bronze.schema().names) == sorted(batch_table.schema().names)
    for table in (bronze, batch_table):
        assert collect_sorted_tuples(
            table.read(), "txn_id", "amount", "fee", "app.os", "app.v", "tags"
        ) == [
            ("T1", "Rs 40", 1, "x", None, None),
            ("T2", "10.0", 0.5, None, 2, ["rent"]),
        ]


def test_parses_only_decimal_strings_as_amounts(spark, lake, landing, bronze):
    amounts = {
        "40d": None,
        "12F": None,
        "0x1p4": None,
        "NaN": None,
        " 2.5e1 ": 25.0,
        "-.5": -0.5,
    }
    land(
        landing, "a.json", [make_transfer_record(text, amount=text) for text in amounts]
    )
    ingest_transfers(spark, str(landing), lake.bronze, TRANSFER_RECORD)
    assert dict(collect_sorted_tuples(bronze.read(), "txn_id", "amount")) == amounts


def test_renames_fields_with_case_insensitive_name_collisions(
    spark, lake, landing, bronze
):
    land(
        landing,
        "a.json",
        [make_transfer_record(Amount=7, _layer="theirs", app={"os": "x", "OS": "y"})],
    )
    for _ in range(2):
        ingest_transfers(spark, str(landing), lake.bronze)
    row = bronze.read().first().asDict(recursive=True)
    renamed = {
        name[:-9]: row[name] for name in row if name.startswith(("Amount_", "_layer_"))
    }
    assert renamed == {"Amount": 7, "_layer": "theirs"}
    assert (row["amount"], row["_layer"]) == ("10.0", "bronze")
    assert sorted(row["app"].values()) == ["x", "y"]
