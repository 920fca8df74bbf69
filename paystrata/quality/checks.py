"""Declarative data quality checks.

Every rule is expressed in terms of value counts, so all rules share one scan per table and one
aggregation by rule and value, with partial aggregation before the shuffle and no joins.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import column, exact_text


class ChecksFailed(RuntimeError):
    """Raised when at least one rule has failing rows."""


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a data quality check on a column of the named table."""

    table: str
    column: str

    kind: ClassVar[str]

    def value(self, rows: DataFrame) -> Column:
        """Return each row's grouping key as a string, or null if the row cannot fail."""
        return exact_text(rows.schema[self.column])

    def weight(self) -> Column:
        """Return each row's contribution to the count."""
        return F.lit(1)

    def counterparts(self, tables: Mapping[str, DataFrame]) -> dict[str, Column]:
        """Return the grouping key expression for each related table, by table name."""
        return {}

    @abstractmethod
    def failing(self, own: Column, other: Column) -> Column:
        """Return a value's failure count, given its counts in this table and the related tables."""


@dataclass(frozen=True)
class NotNull(Rule):
    """Check that the column contains no nulls."""

    kind = "not_null"

    def value(self, rows: DataFrame) -> Column:
        return F.when(column(self.column).isNull(), "")

    def failing(self, own: Column, other: Column) -> Column:
        return own


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Check that every non-null value is in ``accepted``."""

    accepted: tuple

    kind = "accepted_values"

    def value(self, rows: DataFrame) -> Column:
        return F.when(~column(self.column).isin(*self.accepted), "")

    def failing(self, own: Column, other: Column) -> Column:
        return own


@dataclass(frozen=True)
class Unique(Rule):
    """Check that non-null values are unique. Every row with a duplicated value fails."""

    kind = "unique"

    def failing(self, own: Column, other: Column) -> Column:
        return F.when(own > 1, own)


@dataclass(frozen=True)
class UniqueTogether(Unique):
    """Check that the comma-separated columns form a unique composite key. Nulls compare equal."""

    def value(self, rows: DataFrame) -> Column:
        fields = [rows.schema[name.strip()] for name in self.column.split(",")]
        return F.to_json(F.array(*map(exact_text, fields)))


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Check that every non-null value exists in the parent table's column."""

    parent: str
    parent_column: str

    kind = "relationship"

    def counterparts(self, tables: Mapping[str, DataFrame]) -> dict[str, Column]:
        return {self.parent: exact_text(tables[self.parent].schema[self.parent_column])}

    def failing(self, own: Column, other: Column) -> Column:
        return F.when(other == 0, own)


@dataclass(frozen=True)
class SumMatchesRowCount(Rule):
    """Check that a column sums to the source row count. The difference is reported as failures."""

    sources: tuple[str, ...]

    kind = "adds_up"

    def value(self, rows: DataFrame) -> Column:
        return F.lit("")

    def weight(self) -> Column:
        return column(self.column)

    def counterparts(self, tables: Mapping[str, DataFrame]) -> dict[str, Column]:
        return {source: F.lit("") for source in self.sources}

    def failing(self, own: Column, other: Column) -> Column:
        return F.abs(own - other)


def _tally(
    rule_id: Column | int, value: Column, rows: int, own: Column | int, other: int
) -> Column:
    counter = F.struct(*map(F.lit, (rule_id, value, rows, own, other)))
    return counter.cast(
        "struct<number: int, value: string, rows: long, own: long, other: long>"
    )


def check_tables(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its checked and failing row counts and whether it passed."""
    if not rules:
        raise ValueError("no rules to check")
    counters = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        counter = _tally(
            rule_id, rule.value(tables[rule.table]), rows=1, own=rule.weight(), other=0
        )
        counters[rule.table].append(counter)
        for name, value in rule.counterparts(tables).items():
            counters[name].append(_tally(rule_id, value, rows=0, own=0, other=1))

    counter_dfs = [
        tables[name].select(F.inline(F.array(*exprs)))
        for name, exprs in counters.items()
    ]
    # Add a zero counter per rule so that rules on empty tables still appear in the report.
    zero_counter = _tally(F.col("id"), F.lit(None), rows=0, own=0, other=0)
    counter_dfs.append(
        counter_dfs[0]
        .sparkSession.range(0, len(rules), 1, 1)
        .select(F.inline(F.array(zero_counter)))
    )
    grouped = reduce(DataFrame.union, counter_dfs).groupBy("number", "value")
    counts = grouped.agg(
        *[F.sum(name).alias(name) for name in ("rows", "own", "other")]
    )

    def select_by_rule(choices: list) -> Column:
        return F.array(*map(F.lit, choices))[F.col("number")]

    failure_count = select_by_rule(
        [rule.failing(F.col("own"), F.col("other")) for rule in rules]
    )
    totals = counts.groupBy("number").agg(
        F.sum("rows").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.isnotnull("value"), failure_count)), F.lit(0)).alias(
            "failing_rows"
        ),
    )
    return totals.select(
        select_by_rule([rule.table for rule in rules]).alias("table_name"),
        select_by_rule([rule.column for rule in rules]).alias("column_name"),
        select_by_rule([rule.kind for rule in rules]).alias("rule"),
        "checked_rows",
        "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"),
    )


def require_passed(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing the report's failed rules, if there are any."""
    failures = [
        f"{row.table_name}.{row.column_name} {row.rule}: {row.failing_rows} rows"
        for row in report.filter(~F.col("passed")).collect()
    ]
    if failures:
        raise ChecksFailed("; ".join(sorted(failures)))
