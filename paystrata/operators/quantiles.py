"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.ordered import OrderSpec, ordered_scan, rows_after, rows_before


@dataclass(frozen=True)
class Histogram:
    """Per-key frequency counts (``occurrences``) of the non-null numeric column ``value``."""

    counts: DataFrame
    keys: Sequence[str]
    value: str

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], value_col: str) -> Self:
        return cls(
            rows.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences")),
            keys,
            value_col,
        )

    def percentiles(
        self, percents: Mapping[str, int], *extra_aggs: Column
    ) -> DataFrame:
        """Compute each named percentile per key using the nearest-rank method.

        ``extra_aggs`` are additional aggregates over the histogram's rows.
        """
        occurrences = F.col("occurrences")
        ranked_df = ordered_scan(
            self.counts,
            OrderSpec(self.keys, self.value),
            _below=rows_before(occurrences),
            _above=rows_after(occurrences),
        )
        cumulative_count = F.col("_below") + occurrences
        total_count = cumulative_count + F.col("_above")
        percentile_aggs = [
            F.min(
                F.when(
                    cumulative_count * 100 >= total_count * percent, F.col(self.value)
                )
            ).alias(name)
            for name, percent in percents.items()
        ]
        return ranked_df.groupBy(*self.keys).agg(*percentile_aggs, *extra_aggs)
