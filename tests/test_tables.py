"""Lake tables enforce their schema and recover from interrupted writes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, Row
from pyspark.sql import functions as F

from paystrata.operators.merge import (
    add_counts,
    append_missing_keyless,
    insert_new_rows,
    upsert,
)
from paystrata.session import overriding
from paystrata.sources.delta import DeltaTable, partition_filter
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import FORMAT_SETTING, open_table
from paystrata.sources.parquet import ParquetTable
from paystrata.sources.scratch import create_scratch_folder, scratch_scope
from paystrata.sources.tables import MissingTable, SchemaMismatch
from paystrata.streaming.runner import Batch
from tests.feeds import minutes_after
from tests.support import Crash, list_data_files, collect_sorted_tuples

A = ("A", "2024-03-01", 10)
B = ("B", "2024-03-02", 20)
C = ("C", None, 30)


@pytest.fixture
def table(spark, tmp_path):
    return open_table(spark, str(tmp_path / "table"), "day")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, day string, amount bigint"
    )


def test_table_preserves_column_order_and_types(table, rows):
    with pytest.raises(MissingTable):
        table.read()
    assert table.append(rows(A, B, C)) == 3
    assert table.read().dtypes == rows().dtypes
    assert collect_sorted_tuples(table.read()) == [A, B, C]
    assert collect_sorted_tuples(table.read(["2024-03-01", None])) == [A, C]


@pytest.mark.parametrize(
    "change", [{"fee": 1}, {"amount": "text"}], ids=["added", "retyped"]
)
def test_append_rejects_incompatible_schema(table, rows, change):
    table.append(rows(A))
    with pytest.raises(SchemaMismatch):
        table.append(
            rows(B).withColumns({name: F.lit(value) for name, value in change.items()})
        )
    assert collect_sorted_tuples(table.read()) == [A]


def test_append_accepts_missing_columns_and_narrower_types(table, rows):
    table.append(rows(A))
    table.append(rows(B).drop("amount"))
    table.append(rows(C).withColumn("amount", F.lit(30).cast("int")))
    assert collect_sorted_tuples(table.read()) == [A, (*B[:2], None), C]


def test_schema_widening_does_not_rewrite_data_files(table, rows):
    table.append(rows(A))
    original_files = list_data_files(table.path)
    widened_df = rows(B).withColumn("fee", F.lit(1))
    table.widen(widened_df.schema)
    table.append(widened_df)
    assert collect_sorted_tuples(table.read()) == [(*A, None), (*B, 1)]
    assert original_files < list_data_files(table.path)


def test_schema_widening_merges_nested_fields_and_promotes_numeric_types(table, rows):
    table.append(rows(A).withColumn("app", F.expr("array(named_struct('os', 'x'))")))
    app_col = F.expr("array(named_struct('v', 2))")
    widened_df = rows(B).withColumns({"amount": F.lit(0.5), "app": app_col})
    table.widen(widened_df.schema)
    table.append(widened_df)
    actual = collect_sorted_tuples(table.read(), "key", "amount", "app.os", "app.v")
    assert actual == [("A", 10, ["x"], [None]), ("B", 0.5, [None], [2])]


def test_empty_partition_value_is_distinct_from_null(table, rows):
    days = [None, "", "__HIVE_DEFAULT_PARTITION__", "~"]
    table.append(rows(*[("A", day, 1) for day in days]))
    assert (
        collect_sorted_tuples(table.read(), "day")
        == collect_sorted_tuples(table.files(), "day")
        == [(day,) for day in days]
    )
    table.replace_partitions(rows(("B", "~", 2)), ["", "~"])
    assert collect_sorted_tuples(table.read([None, "", "~"])) == [
        ("A", None, 1),
        ("B", "~", 2),
    ]


def test_changed_partitions_are_tracked_but_unknown_after_failed_write(table, rows):
    table.append(rows(A))
    changed_days, version = table.changes.since(None)
    assert changed_days is None and table.changes.since(version)[0] == []
    table.append(rows(B))
    table.replace_partitions(rows(), [None])
    assert table.changes.since(version)[0] == ["2024-03-02", None]
    with patch.object(ParquetTable, "_write", side_effect=Crash), pytest.raises(Crash):
        table.append(rows(A))
    table.append(rows(B))
    assert table.changes.since(version)[0] is None


def test_concurrent_inserts_store_each_key_once(table, rows):
    with ThreadPoolExecutor(4) as pool:
        inserted_counts = pool.map(
            lambda df: insert_new_rows(table, df, ["key"]), [rows(A, B)] * 4
        )
    assert sorted(inserted_counts) == [0, 0, 0, 2] and collect_sorted_tuples(
        table.read()
    ) == [A, B]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, table, rows):
    table.append(rows(A))
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(rows(B))
    assert collect_sorted_tuples(table.read()) == [B]


def test_append_preserves_externally_written_parquet_data(table, rows):
    rows(A).write.partitionBy("day").parquet(table.path)
    table.append(rows(B))
    assert collect_sorted_tuples(table.read(), "key", "day", "amount") == [A, B]


@pytest.mark.parametrize("log", ["_spark_metadata", "_delta_log"])
def test_rejects_writes_to_directory_with_external_transaction_log(table, rows, log):
    Path(table.path, log).mkdir(parents=True)
    for write in (table.append, table.overwrite):
        with pytest.raises(ValueError, match=table.path):
            write(rows(A))
    assert Path(table.path, log).exists() and not list_data_files(table.path)


def test_replace_partitions_leaves_other_partitions_untouched(table, rows):
    table.append(rows(A, B, C))
    untouched_files = list_data_files(f"{table.path}/day=2024-03-02")
    doubled_df = table.read(["2024-03-01"]).withColumn("amount", 2 * F.col("amount"))
    table.replace_partitions(doubled_df, ["2024-03-01", None])
    assert collect_sorted_tuples(table.read()) == [(*A[:2], 20), B]
    assert untouched_files < list_data_files(table.path)
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(rows(B), ["2024-03-01"])


def test_interrupted_partition_rewrite_causes_no_data_loss(spark, table, rows):
    table.append(rows(A, B))

    def delete_partition_then_crash(*_, **__):
        for file in list_data_files(f"{table.path}/day=2024-03-01"):
            file.unlink()
        raise Crash

    with patch.object(
        ParquetTable, "_write", delete_partition_then_crash
    ), pytest.raises(Crash):
        table.replace_partitions(table.read(["2024-03-01"]), ["2024-03-01"])
    assert collect_sorted_tuples(table.read()) == [A, B]
    table.append(rows(C))
    assert collect_sorted_tuples(spark.read.parquet(table.path), "key") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_insert_skips_existing_keys_across_partitions(table, rows):
    overlapping_df = rows(("B", "2024-03-09", 99), C)
    inserted_counts = [
        insert_new_rows(table, df, ["key"])
        for df in (rows(), rows(A, B), overlapping_df, overlapping_df)
    ]
    assert inserted_counts == [0, 2, 1, 0]
    assert collect_sorted_tuples(table.read()) == [A, B, C]


def test_unreadable_table_is_not_treated_as_missing(table, rows):
    # Simulate corruption with a .parquet file that has invalid contents.
    corrupt_file = Path(table.path, "day=2024-03-01", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="(?i)footer"):
        insert_new_rows(table, rows(A), ["key"])
    assert list_data_files(table.path) == {corrupt_file}


def test_upsert_removes_stale_row_when_key_changes_partition(table, rows):
    upsert(table, rows(A, B), "key")
    updated_row = ("A", "2024-03-02", 11)
    assert upsert(table, rows(updated_row, C), "key") == 2
    assert collect_sorted_tuples(table.read()) == [updated_row, B, C]


def test_resumed_keyless_append_adds_only_missing_row_occurrences(table, rows):
    def make_batch(minute, *values):
        return rows(*values).withColumn("loaded_at", F.lit(minutes_after(minute)))

    table.append(make_batch(0, A, B))
    table.append(make_batch(1, A))
    assert append_missing_keyless(table, make_batch(1, A, A, B), "loaded_at") == 2
    assert collect_sorted_tuples(table.read(), "key") == [("A",)] * 3 + [("B",)] * 2


def test_replayed_batch_is_not_counted_twice(table, rows):
    table.create(rows().withColumn("_batch_id", F.lit(0)).schema)
    for batch_id, counts_df in [(0, rows(A, C)), (1, rows(B, C)), (1, rows(B, C))]:
        add_counts(table, counts_df, ["key", "day"], batch_id)
    assert collect_sorted_tuples(table.read(), "key", "amount") == [
        ("A", 10),
        ("B", 20),
        ("C", 60),
    ]


def test_session_config_selects_table_format(spark, tmp_path):
    with overriding(spark, {FORMAT_SETTING: "delta"}):
        table = open_table(spark, str(tmp_path))
    assert isinstance(table, DeltaTable) and not table.exists()
    with overriding(spark, {FORMAT_SETTING: "csv"}), pytest.raises(
        ValueError, match="parquet"
    ):
        open_table(spark, str(tmp_path))


def test_delta_table_issues_one_transaction_per_change(spark, tmp_path, rows):
    """The Delta connector is not installed, so mocks record the calls it would receive."""
    table = DeltaTable(spark, str(tmp_path), "day")
    calls = []

    def mock_save(_, path, table_format, mode, partition_cols, **options):
        Path(path, "_delta_log").mkdir(exist_ok=True)
        assert (table_format, partition_cols) == ("delta", ["day"])
        calls.append((mode, options))

    def mock_sql(statement, **_):
        if statement.startswith("MERGE"):
            calls.append(("merge", statement.partition(" ON ")[2]))
        metrics = {"numOutputRows": "1", "numTargetRowsInserted": "2"}
        return Mock(first=lambda: Row(version=len(calls), operationMetrics=metrics))

    with (
        patch.object(DataFrameWriter, "save", mock_save),
        patch.object(DataFrameReader, "load", return_value=rows(A)),
        patch.object(spark, "sql", mock_sql),
    ):
        assert table.append(rows(A)) == 1
        table.replace_partitions(table.read(), ["2024-03-01"])
        table.replace_partitions(rows(), [])
        table.overwrite(rows(B))
        assert insert_new_rows(table, rows(A, B, C), ["key"]) == 2
        Batch(rows(B), 7, replayed=False, stream_id="s").append(table, rows(B), ["key"])
    assert calls == [
        ("append", {"mergeSchema": "true"}),
        ("append", {}),
        ("overwrite", {"replaceWhere": "`day` = '2024-03-01'"}),
        ("overwrite", {"overwriteSchema": "true", "partitionOverwriteMode": "static"}),
        ("merge", "stored.`key` <=> offered.`key` WHEN NOT MATCHED THEN INSERT *"),
        ("append", {"txnAppId": "s", "txnVersion": "7"}),
    ]


def test_partition_filter_handles_nulls_and_special_characters(rows):
    special_row = ("D", "it's \\", 1)
    assert collect_sorted_tuples(
        rows(A, B, C, special_row).filter(
            partition_filter("day", [None, special_row[1]])
        )
    ) == [C, special_row]


def test_only_directories_created_by_current_run_can_be_deleted(spark, tmp_path):
    external_dir = StoragePath(spark, str(tmp_path))
    external_dir.make_folder()
    with pytest.raises(PermissionError):
        external_dir.discard()
    with scratch_scope():
        scratch_dir = StoragePath(spark, create_scratch_folder(spark, "test"))
        assert scratch_dir.exists()
    assert tmp_path.exists() and not scratch_dir.exists()
