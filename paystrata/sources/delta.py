"""Delta Lake tables. Requires a session with the Delta jars and SQL extension."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paystrata.functions.columns import quoted
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.tables import Table, empty_dataframe, list_partitions


def partition_filter(column: str, partitions: Iterable[str | None]) -> str:
    """Build a SQL predicate that matches the given partition values of ``column``."""

    def build_comparison(partition: str | None) -> str:
        if partition is None:
            return "IS NULL"
        escaped = partition.replace("\\", "\\\\").replace("'", "\\'")
        return f"= '{escaped}'"

    return " OR ".join(
        f"{quoted(column)} {build_comparison(partition)}" for partition in partitions
    )


class DeltaTable(Table):
    """A Delta table. Each write is a single transaction, so concurrent reads are safe."""

    def schema(self) -> StructType | None:
        return (
            self._data_files().schema
            if self.control_file("delta_log").exists()
            else None
        )

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._declare(schema)

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> int:
        txn_options = (
            {"txnAppId": batch[0], "txnVersion": str(batch[1])} if batch else {}
        )
        return self._add(rows, lambda df: self._write(df, "append", **txn_options))

    def insert(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Run an insert-only merge, which is safe even if a concurrent writer skips the lock."""
        merge_condition = " AND ".join(
            f"stored.{quoted(key)} <=> offered.{quoted(key)}" for key in keys
        )
        statement = (
            f"MERGE INTO {self._name} AS stored USING {{rows}} AS offered ON {merge_condition} "
            "WHEN NOT MATCHED THEN INSERT *"
        )

        def merge(source_df: DataFrame) -> int:
            run_merge = partial(source_df.sparkSession.sql, statement, rows=source_df)
            return self._commit(run_merge, "numTargetRowsInserted")

        return self._add(rows, merge)

    def overwrite(self, rows: DataFrame) -> int:
        overwrite_options = {
            "overwriteSchema": "true",
            "partitionOverwriteMode": "static",
        }
        with self.changes.recording(everything=True):
            return self._write(self._escaped(rows), "overwrite", **overwrite_options)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str | None]
    ) -> None:
        partitions = list(partitions)
        if condition := partition_filter(
            self.partition_by, map(self._folder_name, partitions)
        ):
            with self.changes.recording() as changed:
                self._write(
                    self._escaped(self.conform(rows)),
                    "overwrite",
                    replaceWhere=condition,
                )
                changed += partitions

    def _add(self, rows: DataFrame, write: Callable[[DataFrame], int]) -> int:
        self.create(rows.schema)
        rows = self.conform(rows)
        with self.changes.recording() as changed:
            changed += (
                list_partitions(rows, self.partition_by) if self.partition_by else []
            )
            return write(self._escaped(rows))

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("delta").option("ignoreChanges", True)
        return self._unescaped(reader.load(self.path))

    def _rows(self, schema: StructType) -> DataFrame:
        # Pin the version so that a job that scans the table twice reads the same snapshot.
        version = self._last_commit()["version"]
        return (
            self.spark.read.format("delta")
            .option("versionAsOf", version)
            .load(self.path)
        )

    def _data_files(self) -> DataFrame:
        return self.spark.read.format("delta").load(self.path)

    def _declare(self, schema: StructType) -> None:
        self._write(empty_dataframe(self.spark, schema), "append", mergeSchema="true")

    def _write(self, rows: DataFrame, mode: str, **options: str) -> int:
        writer = self._in_even_files(rows).write
        return self._commit(
            lambda: writer.save(self.path, "delta", mode, self._layout, **options)
        )

    def _commit(
        self, operation: Callable[[], object], metric: str = "numOutputRows"
    ) -> int:
        prev_version = self._last_commit()["version"] if self.exists() else None
        operation()
        commit = self._last_commit()
        # An operation that writes no rows may not create a commit.
        return (
            0
            if commit["version"] == prev_version
            else int(commit["operationMetrics"].get(metric, 0))
        )

    @property
    def _name(self) -> str:
        return f"delta.{quoted(unquote(StoragePath(self.spark, self.path).uri()))}"

    def _last_commit(self) -> dict:
        return self.spark.sql(f"DESCRIBE HISTORY {self._name} LIMIT 1").first().asDict()
