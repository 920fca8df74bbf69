"""Data lake layout: one folder per layer, with one subfolder per table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from paystrata.sources.delta import DeltaTable
from paystrata.sources.parquet import ParquetTable
from paystrata.sources.tables import Table

FORMAT_SETTING = "spark.paystrata.tableFormat"
FORMATS = {"parquet": ParquetTable, "delta": DeltaTable}

# The gold tables and their partition columns.
GOLD_TABLES = {
    "gold_upi_daily": "batch_date",
    "gold_card_risk_daily": "event_date",
    "gold_channel_daily": "event_date",
}


def open_table(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> Table:
    """Return the table at ``path`` in the session's configured format. It need not exist yet."""
    table_format = spark.conf.get(FORMAT_SETTING, "parquet")
    if table_format not in FORMATS:
        raise ValueError(
            f"{FORMAT_SETTING} must be one of {', '.join(FORMATS)}, not {table_format}"
        )
    return FORMATS[table_format](spark, path, partition_by)


def transfers_table(spark: SparkSession, layer: str) -> Table:
    return open_table(spark, f"{layer}/upi_transactions", "batch_date")


def swipes_table(spark: SparkSession, layer: str) -> Table:
    return open_table(spark, f"{layer}/cc_swipes", "event_date")


def dead_letter_table(spark: SparkSession, layer: str) -> Table:
    return open_table(spark, f"{layer}/cc_dead_letters", "arrival_date")


def gold_table(spark: SparkSession, layer: str, name: str) -> Table:
    return open_table(spark, f"{layer}/{name}", GOLD_TABLES[name])


def checkpoint_folder(layer: str, stream_name: str) -> str:
    return f"{layer}/checkpoints/{stream_name}"


@dataclass
class Lake:
    """The bronze, silver and gold layers under one root path."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def tables(self) -> dict[str, Table]:
        """Return the tables maintained by a refresh, keyed by name."""
        return {
            "bronze_upi": transfers_table(self.spark, self.bronze),
            "bronze_cards": swipes_table(self.spark, self.bronze),
            "silver_upi": transfers_table(self.spark, self.silver),
            "silver_cards": swipes_table(self.spark, self.silver),
            **{name: gold_table(self.spark, self.gold, name) for name in GOLD_TABLES},
        }
