"""Check each query against its documented schema and its reference SQL spec, if it has one."""

import re
from pathlib import Path

import pytest

from paystrata.catalog import QUERIES
from paystrata.specs import has_spec, load_spec
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    parametrize_queries,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.slow

QUERIES_WITH_SPEC = [name for name in QUERIES if has_spec(name)]


@parametrize_queries(QUERIES_WITH_SPEC, "realistic", "awkward", "empty")
def test_query_result_matches_sql_spec(result, extracts, query, data):
    assert_same_rows(result, run_duckdb_sql(load_spec(query), extracts[data]))


@parametrize_queries(list(QUERIES), "awkward", "empty")
def test_schema_and_unique_keys_match_docs(result, query):
    results_doc = (Path(__file__).parents[1] / "docs" / "results.md").read_text()
    columns = re.search(rf"^\| `{query}` \| (.*) \|$", results_doc, re.MULTILINE)[
        1
    ].split(", ")
    assert sorted(result.columns) == sorted(column.strip("*") for column in columns)
    if keys := [
        column.strip("*").split()[0] for column in columns if column.startswith("**")
    ]:
        assert len(set(collect_sorted_tuples(result, *keys))) == len(result)


@parametrize_queries("bronze_card_catchup", "realistic", "awkward")
def test_backlog_is_drained_in_bounded_batches_in_offset_order(result):
    batch_numbers = [
        number for (number,) in collect_sorted_tuples(result, "batch_number")
    ]
    assert (
        set(batch_numbers) == set(range(1, batch_numbers[-1] + 1))
        and batch_numbers[-1] <= 12
    )
    assert max(map(batch_numbers.count, set(batch_numbers))) <= -(-len(result) // 6)
    partition_batches = [
        (row[0], row[2])
        for row in collect_sorted_tuples(result, "partition", "offset", "batch_number")
    ]
    assert partition_batches == sorted(partition_batches)


@parametrize_queries("silver_overlapping_loads", "realistic")
def test_first_and_largest_overlapping_loads_both_insert_rows(result):
    assert {1, 3} <= {row["loaded_by"] for row in result} <= {1, 2, 3}


@parametrize_queries("gold_card_star", "realistic", "awkward")
def test_merchant_surrogate_keys_map_one_to_one_to_versions(result):
    mappings = set(
        collect_sorted_tuples(result, "merchant_key", "merchant_id", "merchant_version")
    )
    mappings = {row for row in mappings if row[0] is not None or row[2] is not None}
    assert (
        len(mappings)
        == len({row[0] for row in mappings})
        == len({row[1:] for row in mappings})
    )
