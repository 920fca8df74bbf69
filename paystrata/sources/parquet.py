"""Tables stored as folders of Parquet files, with no dependencies beyond Spark.

Plain Parquet does not enforce a schema on append and can lose a partition if an overwrite is
interrupted. Two sidecar files guard against this: the table schema and a manifest of any pending
rewrite. Any Parquet reader can still read the folder.
"""

import random
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.functions.columns import quoted
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.scratch import observed
from paystrata.sources.tables import Table, empty_dataframe, collect_partitions


class ParquetTable(Table):
    """The default table format. Existing Parquet files written by other tools are used as is."""

    def schema(self) -> StructType | None:
        if schema_json := self._schema_note.read_json():
            return StructType.fromJson(schema_json)
        self._refuse_logs("delta_log")
        if not StoragePath(self.spark, self.path).holds_data():
            return None
        return self.spark.read.option("mergeSchema", True).parquet(self.path).schema

    def create(self, schema: StructType) -> None:
        if self._schema_note.exists():
            return
        # Folder names are untyped, so override the type Spark infers for the partition column.
        fields = self.schema() or schema
        self._declare(
            StructType(
                [schema[f.name] if f.name == self.partition_by else f for f in fields]
            )
        )

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> int:
        self._refuse_logs("spark_metadata", "delta_log")
        self.recover()
        self.create(rows.schema)
        rows = self.conform(rows)
        with self.changes.recording() as changed:
            metrics = self._write(self._escaped(rows), "append")
            changed += metrics["days"]
        return metrics["rows"]

    def overwrite(self, rows: DataFrame) -> int:
        self._refuse_logs("spark_metadata", "delta_log")
        with self.changes.recording(everything=True):
            metrics = self._write(
                self._escaped(rows), "overwrite", partitionOverwriteMode="static"
            )
            self._declare(rows.schema)
        return metrics["rows"]

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str | None]
    ) -> None:
        """Stage the rows inside the table folder, then overwrite the given partitions.

        Readers see the staged copy during the rewrite. If it is interrupted, the next writer
        completes it.
        """
        partitions = list(partitions)
        self.recover()
        if not partitions:
            return
        rows, observation = observed(
            self.conform(rows), filled=collect_partitions(self.partition_by)
        )
        folder = f"staged/{uuid.uuid4().hex}"
        staging = self.control_file(folder)
        staging.make_folder()
        self._escaped(rows).write.parquet(
            staging.location, "append", compression=self._compression
        )
        populated = observation.get["filled"]
        if unexpected := set(populated) - set(partitions):
            staging.discard()
            raise ValueError(
                f"rows fall outside the partitions to replace: {unexpected}"
            )
        empty = list(map(self._folder_name, set(partitions) - set(populated)))
        populated = list(map(self._folder_name, populated))
        with self.changes.recording() as changed:
            self._rewrite_note.write_json(
                {"folder": folder, "filled": populated, "emptied": empty}
            )
            self.recover()
            changed += partitions
        staging.discard()

    def recover(self) -> None:
        manifest = self._rewrite_note.read_json()
        if not manifest:
            return
        self._write(
            self._staged_rows(manifest), "overwrite", partitionOverwriteMode="dynamic"
        )
        for partition in manifest["emptied"]:
            self._empty_partition(partition)
        self._rewrite_note.write_json(None)

    def stream(self) -> DataFrame:
        return self._unescaped(
            self.spark.readStream.schema(self.schema()).parquet(self.path)
        )

    def _rows(self, schema: StructType) -> DataFrame:
        table_df = self.spark.read.schema(schema).parquet(self.path)
        rows = table_df.selectExpr(*map(quoted, schema.names))
        if manifest := self._rewrite_note.read_json():
            unchanged_df = rows.filter(
                ~self.holds(manifest["filled"] + manifest["emptied"])
            )
            return unchanged_df.unionByName(self._staged_rows(manifest))
        return rows

    def _data_files(self) -> DataFrame:
        self.recover()
        return self._scan(self.path)

    def _declare(self, schema: StructType) -> None:
        self._schema_note.write_json(schema.toNullable().jsonValue())

    @property
    def _compression(self) -> str:
        """The session's codec if set, else zstd, which beats Spark's default on IDs and tokens."""
        return (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )

    @property
    def _schema_note(self) -> StoragePath:
        return self.control_file("schema.json")

    @property
    def _rewrite_note(self) -> StoragePath:
        return self.control_file("rewrite.json")

    def _refuse_logs(self, *logs: str) -> None:
        for log in logs:
            if self.control_file(log).exists():
                raise ValueError(f"in {self.path}, _{log} decides which files count")

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(folder)

    def _staged_rows(self, manifest: dict) -> DataFrame:
        return self._scan(self.control_file(manifest["folder"]).location)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> dict:
        """Write escaped rows and return the row count (``rows``) and partitions (``days``)."""
        partitions = (
            collect_partitions(self._day(rows)) if self.partition_by else F.array()
        )
        rows, observation = observed(
            self._in_even_files(rows), rows=F.count("*"), days=partitions
        )
        # Randomize the attempt ID, or the commit would also pick up files left by a killed job.
        options["mapreduce.job.application.attempt.id"] = str(
            random.SystemRandom().getrandbits(31)
        )
        writer = rows.write.mode(mode).options(**options).partitionBy(self._layout)
        writer.parquet(self.path, compression=self._compression)
        return observation.get

    def _empty_partition(self, partition: str | None) -> None:
        table_df = self._scan(self.path)
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION (`{self.partition_by}` = :day) TABLE {{none}}",
            args={"day": partition},
            stored=table_df,
            none=empty_dataframe(self.spark, table_df.drop(self.partition_by).schema),
        )
