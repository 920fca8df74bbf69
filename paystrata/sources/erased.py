"""Suppression list of cards with erasure requests, checked by every load that writes swipes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.operators.merge import insert_new_rows
from paystrata.operators.skew import join_preserving_locality, join_lookup
from paystrata.schemas import PERSONAL_COLUMNS
from paystrata.sources.lake import open_table
from paystrata.sources.tables import Table

# Dead letters are often malformed JSON, so extract the token with a regex.
_CARD_TOKEN_PATTERN = r'"card_token"\s*:\s*"([^"]+)"'


def _card_hash(rows: DataFrame) -> Column:
    if "card_token" in rows.columns:
        return F.sha2("card_token", 256)
    tokens = F.regexp_extract_all(
        F.col("raw_value").cast("string"), F.lit(_CARD_TOKEN_PATTERN)
    )
    return F.sha2(F.get(tokens, 0), 256)


@dataclass(frozen=True)
class ErasedCards:
    """A layer's suppression list for swipes and dead letters. Stores only token hashes."""

    spark: SparkSession
    layer: str

    @property
    def _table(self) -> Table:
        return open_table(self.spark, f"{self.layer}/erased_cards")

    def add(self, cards: DataFrame) -> None:
        hashes = cards.select(_card_hash(cards).alias("_card_hash")).dropna().distinct()
        insert_new_rows(self._table, hashes, ["_card_hash"])

    def mark(self, rows: DataFrame, date_col: str | None = None) -> DataFrame:
        """Add an ``_erased`` flag that is true for erased cards and null otherwise.

        Rows clustered by ``date_col`` stay clustered, regardless of the size of the list.
        """
        erased_df = self._table.read().withColumn("_erased", F.lit(True))
        hashed_df = rows.withColumn("_card_hash", _card_hash(rows))
        if date_col:
            return join_preserving_locality(
                hashed_df, erased_df, ["_card_hash"], date_col
            ).drop("_card_hash")
        return join_lookup(hashed_df, erased_df, ["_card_hash"], "left").drop(
            "_card_hash"
        )

    def blank(self, rows: DataFrame, date_col: str | None = None) -> DataFrame:
        """Null out the PII columns of erased cards. See ``mark`` for ``date_col``."""
        if not self._table.exists():
            return rows
        pii_cols = [
            name for name in (*PERSONAL_COLUMNS, "raw_value") if name in rows.columns
        ]
        redacted_cols = {
            name: F.when(F.isnull("_erased"), F.col(name)) for name in pii_cols
        }
        return self.mark(rows, date_col).withColumns(redacted_cols).drop("_erased")
