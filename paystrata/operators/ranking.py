"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName


def top_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task sends at most
    ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def dedupe_by_key(
    rows: DataFrame, key: ColumnOrName, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep one full row per key. Unlike ``dropDuplicates``, the row is chosen by ``order_by``."""
    return top_per_key(rows, [key], order_by, 1, "_place").drop("_place")


def top_with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
    **totals: Column,
) -> DataFrame:
    """Return ``top_per_key`` joined with aggregates over all rows of each key. Keys may be null.

    The totals use ``groupBy`` because window functions would send all rows of a key to one task.
    """
    join_key = F.struct(*keys).alias("_group")
    totals_df = rows.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    top_df = top_per_key(rows, keys, order_by, limit, rank_col).select("*", join_key)
    return top_df.join(totals_df.select(join_key, *totals), "_group").drop("_group")
