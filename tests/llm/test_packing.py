"""Tests for histogram-based packing plans and assigning document chunks to sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm import queries
from paystrata.llm.pack_plan import (
    pack_best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeats,
    plan_packing,
)
from paystrata.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_files import encode_texts
from tests.support import collect_records, collect_sorted_tuples


def make_length_histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def check_and_count_sequence_tokens(
    chunks: list[dict], capacity: int
) -> dict[int, int]:
    """Count tokens per sequence, asserting that chunks are contiguous and within capacity."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        chunks, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return token_counts


def test_least_squares_outperforms_best_fit_decreasing():
    histogram = make_length_histogram({40: 100, 30: 200}, 100)
    assert plan_packing(histogram, 100) == {(40, 30, 30): 100}
    assert pack_best_fit_decreasing(histogram, 100).total() == 117


def test_enumerates_all_patterns_at_standard_capacity():
    patterns = enumerate_exact_patterns(
        make_length_histogram(dict.fromkeys(range(1, 2049), 1), 2048), 2048
    )
    # The number of integer partitions of n into at most three parts is round((n + 3)^2 / 12).
    assert len(np.unique(patterns, axis=0)) == round((2048 + 3) ** 2 / 12)
    assert set(patterns.sum(axis=1)) == {2048}


def test_pattern_limit_preserves_all_chunks():
    counts = dict.fromkeys(range(1, 101), 7)
    plan = plan_packing(make_length_histogram(counts, 100), 100, max_patterns=60)
    assert (
        Counter(length for pattern in plan.elements() for length in pattern) == counts
    )


def test_fit_repeats_reproduces_feasible_histogram():
    patterns = enumerate_exact_patterns(np.ones(65, np.int64), 64)
    true_repeats = np.random.default_rng(0).integers(0, 1000, len(patterns))
    histogram = np.bincount(patterns.ravel(), np.repeat(true_repeats, 3)).astype(
        np.int64
    )
    histogram[0] = 0
    repeats = fit_repeats(patterns, histogram)
    fitted = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    assert repeats.min() >= 0 and fitted[1:] == pytest.approx(histogram[1:], rel=0.01)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_plan_packs_each_chunk_once_within_capacity(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_packing(make_length_histogram(counts, 40), 40).items():
        assert 0 < sum(pattern) <= 40 and repeats > 0
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == counts


def test_splits_edge_case_documents_only_at_capacity(
    spark, word_encoding, either_scale
):
    rows = [
        *make_edge_case_rows(),
        *[(n, generate_text(n % 20, 5 + n % 20)) for n in range(200)],
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), word_encoding, 128
    )
    expected = [
        (
            doc_id,
            byte_offset // 512,
            byte_offset // 4,
            ids[byte_offset : byte_offset + 512],
        )
        for (doc_id, _), ids in zip(
            rows, encode_texts(word_encoding, [text for _, text in rows])
        )
        for byte_offset in range(0, len(ids), 512)
    ]
    chunks = collect_records(chunks_df)
    assert Counter(
        collect_sorted_tuples(chunks, "doc_id", "piece", "start", "ids")
    ) == Counter(expected)
    assert all(zlib.crc32(chunk["ids"]) == chunk["ids_crc32"] for chunk in chunks)

    sequences = dict(
        collect_sorted_tuples(assemble_sequences(chunks_df), "sequence_id", "ids")
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == check_and_count_sequence_tokens(chunks, 128)
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )


def test_empty_input_returns_no_rows(spark, word_encoding):
    assert pack_documents(make_documents_df(spark, []), word_encoding).isEmpty()


def test_query_achieves_near_optimal_packing_efficiency(spark, corpus):
    token_counts = check_and_count_sequence_tokens(
        collect_records(queries.packed_sequences(spark, corpus)), 2048
    )
    assert sum(token_counts.values()) > 0.995 * 2048 * len(token_counts)
