"""Read extracts: folders with one Parquet table, named ``<table>.parquet``, per payment dataset.

``upi_transactions`` and ``cc_swipes`` are bronze tables; ``upi_files`` and ``card_messages`` are
raw feed archives; ``card_disputes``, ``banks`` and ``merchant_categories`` are supporting tables.
Each package's ``queries`` module runs its jobs on an extract.

A lake root can also be used as an extract. Its stored bronze and silver tables are read directly,
so reports on the live lake do not recompute silver.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paystrata.layers.bronze import INGESTED_AT
from paystrata.layers.gold import payments
from paystrata.layers.silver import refine_swipes, refine_transfers
from paystrata.schemas import TRANSFER_RECORD, fields_through
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import Lake, swipes_table, transfers_table
from paystrata.sources.messages import MessageFolder

_BRONZE_TABLES = {"upi_transactions": transfers_table, "cc_swipes": swipes_table}


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    @cached_property
    def _lake(self) -> Lake | None:
        lake = Lake(self.spark, self.folder)
        return lake if StoragePath(self.spark, lake.silver).exists() else None

    def table(self, name: str) -> DataFrame:
        if self._lake and name in _BRONZE_TABLES:
            return _BRONZE_TABLES[name](self.spark, self._lake.bronze).read()
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def topic(self) -> MessageFolder:
        """Return a streaming source that reads the archived card messages in place."""
        archive_path = f"{self.folder}/card_messages.parquet"
        if not StoragePath(self.spark, archive_path).exists():
            raise FileNotFoundError(archive_path)
        # File streams need a directory or glob; the braces turn even a single file into a glob.
        return MessageFolder(f"{self.folder}/{{card_messages.parquet}}")

    def swipes(self) -> DataFrame:
        """Return the silver swipes."""
        if self._lake:
            return swipes_table(self.spark, self._lake.silver).read()
        return refine_swipes(self.table("cc_swipes"))

    def transfers(self, last_field: str = "batch_date") -> DataFrame:
        """Return the silver transfers, with at least the fields up to and including ``last_field``.

        Deduplication breaks ties on every field in schema order, which prevents column pruning.
        Later fields only break ties between rows that match on the earlier ones, so it is safe
        to drop trailing fields that a job does not use, such as the long ``note``.
        """
        if self._lake:
            return transfers_table(self.spark, self._lake.silver).read()
        fields = fields_through(TRANSFER_RECORD, last_field).names
        return refine_transfers(
            self.table("upi_transactions").select(*fields, INGESTED_AT)
        )

    def payments(self) -> DataFrame:
        """Return silver transfers and swipes in a common schema."""
        return payments(self.transfers("sender_vpa"), self.swipes())
