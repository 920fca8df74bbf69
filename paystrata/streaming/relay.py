"""Stage a stream's micro-batches as Parquet files for downstream streaming queries."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.filesystem import StoragePath


@dataclass(frozen=True)
class BatchStagingArea:
    """Publish each batch once, atomically, as a subdirectory so readers never see partial data."""

    spark: SparkSession
    folder: str
    columns: str

    def publish(self, rows: DataFrame, batch_id: int, *, even: bool = False) -> None:
        """Publish the rows unless a batch with this ID already exists.

        Set ``even`` to skip the shuffle when the rows are already balanced across tasks.
        """
        temp_path = StoragePath(self.spark, f"{self.folder}/_draft-{uuid.uuid4().hex}")
        temp_path.make_folder()
        (rows if even else rows.hint("rebalance")).write.mode("append").parquet(
            temp_path.location
        )
        batch_path = StoragePath(self.spark, f"{self.folder}/batch-{batch_id:018}")
        if batch_path.exists():
            temp_path.discard()
        else:
            temp_path.move_to(batch_path)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        StoragePath(self.spark, self.folder).make_folder()
        return (
            reader.schema(self.columns)
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )
