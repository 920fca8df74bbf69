"""Skew-tolerant running aggregates over each key's ordered rows.

A window function sends all rows of a key to one task. That is the cheapest plan for non-skewed
keys, and ``window_scan`` uses it. ``sliced_scan`` produces the same result for hot keys by
splitting them into range partitions (slices) and exchanging only slice totals between tasks.
``ordered_scan`` and ``compute_with_skew_split`` route each key to the appropriate plan.

Every measure's frame is unbounded at one end, so both plans cost one sort and constant work per
row. A sliding window sum is the difference of two measures.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column
from paystrata.operators.skew import (
    find_hot_keys,
    hot_key_rows,
    deterministic_salt,
    shuffle_partitions,
)
from paystrata.sources.scratch import materialize, materialize_with_count

# Slices are hash partitioned across tasks, which is only balanced with enough slices.
_SLICES_PER_TASK = 4
_MIN_SLICES = 32

# ``F.sum``, ``F.min`` or ``F.max``. An empty sum is 0; an empty minimum or maximum is null.
Combine = Callable[[Column], Column]


@dataclass(frozen=True)
class OrderSpec:
    """Partitions rows by ``keys`` and orders them by the numeric ``position``, then by ``ties``.

    Keys may be null; the position and tiebreaker columns must not be.
    """

    keys: Sequence[str]
    position: str
    ties: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class Measure:
    """A window calculation over preceding or following rows, built by the functions below."""

    value: Column
    combine: Combine | None
    looks_back: bool
    gap: int | None = None
    shared: tuple[str, ...] = ()

    def with_same(self, *columns: str) -> Self:
        """Return a copy of this measure that is also partitioned by ``columns``."""
        return replace(self, shared=columns)


def aggregate_earlier(agg_func: Combine, value: ColumnOrName, by: int = 1) -> Measure:
    """Aggregate the rows whose position is at most the current position minus ``by``."""
    return Measure(column(value), agg_func, looks_back=True, gap=by)


def aggregate_later(agg_func: Combine, value: ColumnOrName, by: int = 1) -> Measure:
    """Aggregate the rows whose position is at least the current position plus ``by``."""
    return Measure(column(value), agg_func, looks_back=False, gap=by)


def rows_before(weight: Column | int = 1) -> Measure:
    """Count the preceding rows by ``weight``. A boolean weight counts only matching rows."""
    return Measure(F.lit(weight).cast("long"), F.sum, looks_back=True)


def rows_after(weight: Column | int = 1) -> Measure:
    """Count the following rows by ``weight``. A boolean weight counts only matching rows."""
    return Measure(F.lit(weight).cast("long"), F.sum, looks_back=False)


def previous_value(value: ColumnOrName) -> Measure:
    """Get the last non-null value among the preceding rows."""
    return Measure(column(value), None, looks_back=True)


def next_value(value: ColumnOrName) -> Measure:
    """Get the value of the next row, like ``F.lead``."""
    return Measure(column(value), None, looks_back=False)


class Scan(Protocol):
    def __call__(
        self, rows: DataFrame, order: OrderSpec, /, **measures: Measure
    ) -> DataFrame:
        """Return ``rows`` with one new column per measure."""


def ordered_scan(
    rows: DataFrame, order: OrderSpec, /, **measures: Measure
) -> DataFrame:
    """Add the measures to ``rows``, using ``sliced_scan`` for hot keys."""
    return compute_with_skew_split(
        rows, order.keys, lambda df, scan: scan(df, order, **measures)
    )


def compute_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Run ``compute`` separately on non-skewed and hot keys, each with the appropriate scan.

    ``compute`` may scan several times when one measure depends on another; non-skewed keys are
    still shuffled only once. The input is materialized first because it is read more than once.
    """
    rows, row_count = materialize_with_count(rows)
    hot_keys = find_hot_keys(rows, keys, row_count)
    if not hot_keys:
        return compute(rows.repartition(*keys), window_scan)
    non_skewed_df = compute(
        rows.filter(~hot_keys.match(keys)).repartition(*keys), window_scan
    )
    spark = rows.sparkSession
    hot_row_count = row_count * sum(hot_keys.shares.values())
    num_tasks = min(
        math.ceil(hot_row_count / hot_key_rows(spark)), shuffle_partitions(spark)
    )
    hot_key_scan = partial(sliced_scan, max(num_tasks * _SLICES_PER_TASK, _MIN_SLICES))
    return non_skewed_df.unionByName(
        compute(rows.filter(hot_keys.match(keys)), hot_key_scan)
    )


def window_scan(rows: DataFrame, order: OrderSpec, /, **measures: Measure) -> DataFrame:
    """Compute the measures with window functions, for keys that fit in a single task."""
    sort_cols = [order.position, *order.ties]

    def build_window_expr(measure: Measure) -> Column:
        keys = [*order.keys, *measure.shared]
        if measure.gap is not None:
            window = _ordered_window(keys, [order.position], measure.looks_back)
            range_frame = window.rangeBetween(Window.unboundedPreceding, -measure.gap)
            return _finalize_measure(
                measure, measure.combine(measure.value).over(range_frame)
            )
        row_frame = _preceding_rows_window(keys, sort_cols, measure.looks_back)
        if measure.combine:
            return _finalize_measure(
                measure, measure.combine(measure.value).over(row_frame)
            )
        if measure.looks_back:
            return F.last(measure.value, ignorenulls=True).over(row_frame)
        return F.lead(measure.value).over(
            _ordered_window(keys, sort_cols, ascending=True)
        )

    return rows.withColumns(
        {name: build_window_expr(measure) for name, measure in measures.items()}
    )


def sliced_scan(
    num_slices: int, rows: DataFrame, order: OrderSpec, /, **measures: Measure
) -> DataFrame:
    """Compute the measures for keys too large for one task, even if all rows share one position.

    Range partitioning splits the sorted marker rows into equally sized slices. Each slice then
    gets boundary markers that hold the totals of the preceding and following slices.
    """
    markers_df = _build_markers(rows, order, measures).repartitionByRange(
        num_slices, *order.keys, "_sort"
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    markers_df = materialize(markers_df.withColumn("_slice", F.spark_partition_id()))
    combined_df = markers_df.withColumn("_edge", F.lit(0))
    for shared_cols in sorted({measure.shared for measure in measures.values()}):
        measure_group = {
            name: measure
            for name, measure in measures.items()
            if measure.shared == shared_cols
        }
        boundaries_df = _slice_boundary_markers(
            markers_df, order.keys, shared_cols, measure_group
        )
        combined_df = combined_df.unionByName(boundaries_df, allowMissingColumns=True)
    slice_keys = [*order.keys, "_slice"]
    running_exprs = _running_aggregates(measures, slice_keys, ["_edge", "_sort"])
    scanned_df = combined_df.repartition(*slice_keys).withColumns(running_exprs)
    result_cols = [
        _finalize_measure(
            measure, F.col(name) if measure.combine else F.col(name)["value"]
        ).alias(name)
        for name, measure in measures.items()
    ]
    return scanned_df.filter(F.col("_row").isNotNull()).select("_row.*", *result_cols)


def _running_aggregates(
    measures: dict[str, Measure], keys: Sequence[str], sort_cols: Sequence[str]
) -> dict[str, Column]:
    """Aggregate each measure's column over the preceding or following rows, per its direction."""
    return {
        name: _get_combiner(measure)(F.col(name)).over(
            _preceding_rows_window(
                [*keys, *measure.shared], sort_cols, measure.looks_back
            )
        )
        for name, measure in measures.items()
    }


def _slice_boundary_markers(
    markers_df: DataFrame,
    keys: Sequence[str],
    shared_cols: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Build each slice's start (-1) and end (1) markers with totals of earlier and later slices."""
    boundaries = {
        name: -1 if measure.looks_back else 1 for name, measure in measures.items()
    }
    totals_df = markers_df.groupBy(*keys, *shared_cols, "_slice").agg(
        *[
            _get_combiner(measure)(F.col(name)).alias(name)
            for name, measure in measures.items()
        ]
    )
    return (
        totals_df.withColumns(_running_aggregates(measures, keys, ["_slice"]))
        .withColumn("_edge", F.explode(F.lit(sorted(set(boundaries.values())))))
        .withColumns(
            {
                name: F.when(F.col("_edge") == boundaries[name], F.col(name))
                for name in boundaries
            }
        )
    )


def _build_markers(
    rows: DataFrame, order: OrderSpec, measures: dict[str, Measure]
) -> DataFrame:
    """Explode rows into markers so each measure aggregates all preceding or all following markers.

    Each row produces one base marker, plus one marker per distinct gap. That marker is shifted by
    the gap, sorts just before (or after) the rows at that position, and holds the row's
    contribution to their aggregates.
    """
    base_offset = (0, 0)

    def get_offset(measure: Measure) -> tuple[int, int]:
        if measure.gap is None:
            return base_offset
        return (measure.gap, -1) if measure.looks_back else (-measure.gap, 1)

    def has_offset(shift: int, side: int) -> Column:
        return (F.col("_shift") == shift) & (F.col("_side") == side)

    offsets = [
        F.struct(F.lit(shift).cast("long").alias("_shift"), F.lit(side).alias("_side"))
        for shift, side in sorted({base_offset, *map(get_offset, measures.values())})
    ]
    sort_key = F.struct(
        (F.col(order.position) + F.col("_shift")).alias("_position"),
        "_side",
        *order.ties or [deterministic_salt(rows).alias("_spread")],
    )

    def get_contribution(measure: Measure) -> Column:
        if measure.combine:
            return measure.value
        sortable_value = F.struct(sort_key.alias("sort"), measure.value.alias("value"))
        return (
            F.when(measure.value.isNotNull(), sortable_value)
            if measure.looks_back
            else sortable_value
        )

    return rows.select("*", F.inline(F.array(*offsets))).select(
        *order.keys,
        *sorted({name for measure in measures.values() for name in measure.shared}),
        sort_key.alias("_sort"),
        F.when(has_offset(*base_offset), F.struct(*rows.columns)).alias("_row"),
        *[
            F.when(has_offset(*get_offset(measure)), get_contribution(measure)).alias(
                name
            )
            for name, measure in measures.items()
        ],
    )


def _ordered_window(
    keys: Sequence[str], sort_cols: Sequence[str], ascending: bool
) -> WindowSpec:
    # Reverse the sort to look ahead: Spark recomputes an unbounded following frame for every row.
    return Window.partitionBy(*keys).orderBy(
        *map(F.asc if ascending else F.desc, sort_cols)
    )


def _preceding_rows_window(
    keys: Sequence[str], sort_cols: Sequence[str], ascending: bool
) -> WindowSpec:
    return _ordered_window(keys, sort_cols, ascending).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _get_combiner(measure: Measure) -> Combine:
    return measure.combine or (F.max if measure.looks_back else F.min)


def _finalize_measure(measure: Measure, result: Column) -> Column:
    return F.coalesce(result, F.lit(0)) if measure.combine is F.sum else result
