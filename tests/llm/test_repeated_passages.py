"""Tests for cross-document substring deduplication, checked against a brute-force window lookup."""

import hashlib
import random
from collections import Counter

import pytest

from paystrata.llm import queries
from paystrata.llm.repeated_passages import TaskSizeLimits, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TINY_SIZES = TaskSizeLimits(
    chunk_bytes=30_000, block_bytes=20_000, bucket_suffixes=1024, hot_uses=20
)


def removed(docs_df, *args) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeated_passages(docs_df, *args).collect()
    )


def make_overlapping_texts(count: int) -> list[tuple[int, str]]:
    """Build texts from overlapping slices of one source; a third also share a common passage."""
    rng = random.Random(0)
    source = generate_text(1, 400)
    passage = generate_text(2, 30)
    starts = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(count)]
    slices = [
        [source[start : start + rng.randint(30, 90)] for start in row] for row in starts
    ]
    return [
        (n * 37 % count, ("|" if n % 3 else passage).join(row))
        for n, row in enumerate(slices)
    ]


def test_removes_expected_spans(spark):
    a, b, c = ("".join(f"{prefix}{n:04}" for n in range(10)) for prefix in "abc")
    rows = [(1, a), (2, b + b), (3, f"<{a[:49]}>"), (4, f"<{b}{a}>")]
    rows += [(5, c[:25]), (6, c[25:]), (7, c)]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in removed(make_documents_df(spark, rows))
    }
    assert spans_by_doc == {1: (), 2: (), 3: (), 4: ((1, 101),), 5: (), 6: (), 7: ()}


@pytest.mark.parametrize(
    "width, sizes",
    [(50, TaskSizeLimits()), (50, TINY_SIZES), (9, TINY_SIZES), (130, TINY_SIZES)],
)
def test_matches_brute_force_on_edge_cases_and_overlapping_texts(spark, width, sizes):
    near_duplicates = [
        (300 + n, replace_random_words(generate_text(3, 300), n, n % 4))
        for n in range(12)
    ]
    periodic_rows = [
        (400, "x" + "la " * 300),
        (2000, "\x00" * 200),
        (2001, "é\x00" + "\x00" * 140),
    ]
    rows = [
        *make_edge_case_rows(),
        *make_overlapping_texts(200),
        *near_duplicates,
        *periodic_rows,
    ]
    actual = removed(
        with_conflicting_columns(make_documents_df(spark, rows)), width, sizes
    )
    assert actual == Counter(brute_force.without_repeats(rows, width))


def test_deduplicates_block_filled_with_identical_texts(spark):
    rows = [(n, "z" * 60) for n in range(40)]
    sizes = TaskSizeLimits(chunk_bytes=100, block_bytes=100)
    actual = removed(make_documents_df(spark, rows), 50, sizes)
    assert actual == Counter(brute_force.without_repeats(rows, 50))


def test_returns_one_result_per_row_when_duplicates_exceed_chunk_size(spark):
    text = generate_text(4, 20)
    rows = [
        (1, text[:70]),
        *[(5, text)] * 5000,
        (5, text[30:]),
        *[(None, text)] * 4096,
        (9, None),
    ]
    actual = removed(make_documents_df(spark, rows), 50, TINY_SIZES)
    assert actual == Counter(brute_force.without_repeats(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_input_with_no_complete_window(spark, rows):
    assert removed(make_documents_df(spark, rows)) == Counter(
        brute_force.without_repeats(rows, 50)
    )


def test_query_hashes_remaining_bytes(spark, corpus, corpus_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force.without_repeats(
            corpus_rows, 50
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passage_removal(spark, corpus)
    ) == sorted(expected)
