"""Erasure of cardholder personal data, keeping the card's payments in all aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paystrata.sources.erased import ErasedCards
from paystrata.sources.lake import Lake, dead_letter_table, open_table
from paystrata.sources.scratch import materialize, scratch_scope
from paystrata.sources.tables import Table, list_partitions


@scratch_scope()
def erase_cards(
    lake: Lake, cards: DataFrame, extra_dirs: Sequence[str] = ()
) -> dict[str, list[str | None]]:
    """Redact the personal data of each ``card_token`` in existing rows and future deliveries.

    Covers bronze, silver, the dead letters, and any quarantine or archive in the lake root, bronze
    or ``extra_dirs``. Only partitions containing these cards are rewritten; they are returned by
    table path. The topic, the live monitors and other copies follow their own retention policies.
    """
    spark = lake.spark
    cards = materialize(cards.select("card_token"))
    for layer in (lake.bronze, lake.silver):
        ErasedCards(spark, layer).add(cards)
    # Redact bronze first so a refresh after an interruption cannot copy a card back into silver.
    tables = [
        dead_letter_table(spark, lake.bronze),
        *[
            open_table(spark, f"{folder}/{name}", "event_date")
            for folder in dict.fromkeys(
                [lake.bronze, lake.silver, lake.root, *extra_dirs]
            )
            for name in ("cc_swipes", "cc_quarantine")
        ],
    ]
    erased = ErasedCards(spark, lake.bronze)
    return {
        table.path: _redact_personal_data(table, erased)
        for table in tables
        if table.exists()
    }


def _redact_personal_data(table: Table, erased: ErasedCards) -> list[str | None]:
    partition_col = table.partition_by
    partitions = list_partitions(
        erased.mark(table.read(), partition_col).filter("_erased"), partition_col
    )
    if partitions:
        rows = table.read(partitions)
        table.fed_by(rows).replace_partitions(
            erased.blank(rows, partition_col), partitions
        )
    return partitions
