"""Helpers for inspecting and comparing results regardless of row order and time zone."""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from paystrata.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING

# Force small tables to use the plans for skewed keys and join sides too large to broadcast.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "20",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Crash(Exception):
    """Raised to simulate a killed process."""


class QueryResult(list):
    """Query rows from ``collect_records``, with column names and types in ``columns``."""

    def __init__(self, rows: list[dict], dtypes: list[tuple[str, str]]):
        super().__init__(rows)
        self.columns = [" ".join(name_and_type) for name_and_type in dtypes]


def parametrize_queries(
    queries: str | Sequence[str], *extracts: str, scale: str = "small"
):
    """Parametrize a test by query and extract; the ``result`` fixture provides the query's rows."""
    query_names = [queries] if isinstance(queries, str) else queries
    cases = [(query, extract, scale) for extract in extracts for query in query_names]
    return pytest.mark.parametrize("query, data, scale", cases)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    return [
        {k: _normalize_value(v) for k, v in row.items()}
        for row in rows.toArrow().to_pylist()
    ]


def collect_sorted_tuples(rows: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    if isinstance(rows, DataFrame):
        return collect_sorted_tuples(collect_records(rows.select(*columns or ["*"])))
    tuples = [tuple(row[name] for name in columns or row) for row in rows]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def list_data_files(table_path: str) -> set[Path]:
    """List a table's Parquet files, skipping underscore-prefixed paths that readers ignore."""
    return {
        file
        for file in Path(table_path).rglob("*.parquet")
        if "/_" not in str(file)[len(table_path) :]
    }


def run_duckdb_sql(statement: str, extract_dir: Path) -> list[dict]:
    """Run a SQL statement in DuckDB against an extract's tables."""
    with duckdb.connect(config={"memory_limit": "2GB"}) as connection:
        for table_path in extract_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        rows = connection.execute(statement).fetchall()
        column_names = [column[0] for column in connection.description]
    return [dict(zip(column_names, map(_normalize_value, row))) for row in rows]


def _normalize_for_comparison(column: str, value: object) -> object:
    if not isinstance(value, float):
        return value
    if math.isnan(value):
        return "NaN"
    # Monetary values must match exactly; ratios may differ by floating-point rounding.
    return (
        value
        if "amount" in column or column == "running_net"
        else float(f"{value:.12g}")
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing only the columns in ``expected``."""
    columns = list((expected or actual or [{}])[0])
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_for_comparison(name, row[name]) for name in columns)
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
