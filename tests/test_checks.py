"""Tests that data quality checks count failing rows per rule and report pass or fail."""

import pytest

from paystrata.quality.checks import (
    AcceptedValues,
    SumMatchesRowCount,
    ChecksFailed,
    NotNull,
    ForeignKey,
    Unique,
    UniqueTogether,
    check_tables,
    require_passed,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def tables(spark):
    rows = [("a", 1), ("a", 2), ("A", 1), (None, 1), (None, 1)]
    return {
        "rows": spark.createDataFrame(rows, "code string, size int"),
        "codes": spark.createDataFrame(
            [("a",), ("a",), ("unused",), (None,)], "known string"
        ),
    }


def test_reports_every_rule_and_fails_nulls_only_where_disallowed(tables):
    failure_counts = {
        NotNull("rows", "code"): 2,
        NotNull("rows", "size"): 0,
        Unique("rows", "code"): 2,
        UniqueTogether("rows", "code, size"): 2,
        AcceptedValues("rows", "code", ("a",)): 1,
        ForeignKey("rows", "code", "codes", "known"): 1,
        SumMatchesRowCount("rows", "size", ("codes",)): 2,
    }
    expected = [
        (rule.table, rule.column, rule.kind, 5, count, count == 0)
        for rule, count in failure_counts.items()
    ]
    assert collect_sorted_tuples(check_tables(tables, list(failure_counts))) == sorted(
        expected
    )


def test_error_message_lists_each_failed_rule(tables):
    require_passed(check_tables(tables, [NotNull("rows", "size")]))
    with pytest.raises(ChecksFailed, match="^rows.code not_null: 2 rows$"):
        require_passed(
            check_tables(tables, [NotNull("rows", "size"), NotNull("rows", "code")])
        )
