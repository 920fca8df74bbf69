"""Tests for near-duplicate grouping, checked against all-pairs Jaccard similarity."""

import random
from collections import Counter

import pytest

from paystrata.llm import queries
from paystrata.llm.crowds import assign_subgroups, find_candidate_nodes
from paystrata.llm.near_duplicates import (
    CELL_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
)
from paystrata.llm.sketches import Similarity
from paystrata.session import overriding
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, collect_sorted_tuples


def make_near_duplicate_edge_cases() -> list[tuple[int, str]]:
    """Build a near-threshold cluster, a chain, exact duplicates, tiny texts and shared boilerplate."""
    chain_words = generate_text(2, 900).split(" ")
    texts = [
        *[
            replace_random_words(generate_text(1, 200), seed, seed % 9)
            for seed in range(120)
        ],
        *[" ".join(chain_words[start : start + 150]) for start in range(0, 600, 10)],
        *[
            f"{generate_text(3, 80)} {generate_text(seed, seed % 25)}"
            for seed in range(10, 90)
        ],
        *[generate_text(4, 30)] * 40,
        *[" ".join(chain_words[:count]) for count in range(1, 16)],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_pair_exactly_at_threshold(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), Similarity(3, 85))
    assert collect_sorted_tuples(result_df) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]


@pytest.mark.parametrize(
    "width, percent, cell_bytes, settings",
    [(5, 80, CELL_BYTES, {}), (3, 85, 30_000, LARGE_SCALE_CONF)],
)
def test_groups_match_brute_force(spark, width, percent, cell_bytes, settings):
    rows = [*make_edge_case_rows(), *make_near_duplicate_edge_cases()]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    with overriding(spark, settings):
        actual = collect_sorted_tuples(
            find_near_duplicates(docs_df, Similarity(width, percent), cell_bytes)
        )
    assert Counter(actual) == Counter(
        brute_force.find_near_duplicate_groups(rows, width, percent)
    )


def make_templated_text(prefix: object, n_extra_words: int) -> str:
    """Build text with 80 shared five-word shingles, plus one shingle per extra word."""
    return " ".join(
        [
            *(f"t{n}" for n in range(84)),
            *(f"{prefix}x{n}" for n in range(n_extra_words)),
        ]
    )


def test_candidates_exclude_pages_that_cannot_reach_threshold(spark):
    # Pages 0 and 1 are exactly at the threshold, 80 / (80 + 8 + 12); page 2 is one word too long.
    extra_word_counts = [8, 12, 13, *range(14, 60)]
    pages = [
        (n, 0, 80 + n_extra, make_templated_text(n, n_extra))
        for n, n_extra in enumerate(extra_word_counts)
    ]
    near_duplicates = [
        (100 + n, 0, 150 + n, make_templated_text("twin", 70 + n)) for n in range(2)
    ]
    schema = "node long, clan long, n_shingles long, text string"
    members_df = spark.createDataFrame([*pages, *near_duplicates], schema).repartition(
        3
    )
    pairs_df = spark.createDataFrame([(0, 0)], "clan long, partner long")
    assert collect_sorted_tuples(
        find_candidate_nodes(members_df, pairs_df, Similarity())
    ) == [(0, 0), (1, 0), (100, 0), (101, 0)]


def test_groups_large_template_cluster_with_few_duplicates(spark):
    texts = [make_templated_text(n, 11 + n % 30) for n in range(150)]
    texts += [
        make_templated_text("a", 10),
        make_templated_text("b", 10),
        make_templated_text(29, 39),
        make_templated_text(58, 45),
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted_tuples(
        find_near_duplicates(make_documents_df(spark, rows), cell_bytes=20_000)
    )
    assert actual == sorted(brute_force.find_near_duplicate_groups(rows, 5, 80))
    assert {row[0]: row[2] for row in actual if not row[3]} == {
        151: 150,
        152: 29,
        153: 58,
    }


def test_subgroups_split_templated_pages_but_keep_duplicates_together(spark):
    pages = [(n, make_templated_text(n // 3, 40 + n % 3)) for n in range(60)]
    # Both pairs are exactly at the threshold: one text contained in another, and two of equal size.
    nested_words = [f"p{n}" for n in range(104)]
    shifted_words = [f"s{n}" for n in range(104)]
    edge_cases = [
        nested_words,
        nested_words[:84],
        shifted_words[:94],
        shifted_words[10:],
    ]
    pages += [(n, " ".join(words)) for n, words in zip([60, 61, 63, 64], edge_cases)]
    pages += [(99, make_templated_text("alone", 50))]
    member_rows = [
        (n, len(brute_force.build_shingles(text, 5)), text) for n, text in pages
    ]
    members_df = spark.createDataFrame(
        member_rows, "node long, n_shingles long, text string"
    )
    subgroup_by_node = dict(
        collect_sorted_tuples(assign_subgroups(members_df, Similarity()))
    )
    assert subgroup_by_node.keys() == {n for n, _ in pages} - {99}
    assert all(
        subgroup // 3 == node // 3 for node, subgroup in subgroup_by_node.items()
    )
    assert len(set(subgroup_by_node.values())) == 22


def test_groups_large_template_cluster_with_many_duplicates(spark, either_scale):
    texts = [make_templated_text(n // 2, 9 + n // 2 % 40 + n % 2) for n in range(240)]
    rows = list(
        enumerate(
            [
                *texts,
                *[make_templated_text("often", n_extra) for n_extra in range(60, 90)],
            ]
        )
    )
    actual = collect_sorted_tuples(
        find_near_duplicates(make_documents_df(spark, rows), cell_bytes=16_000)
    )
    assert actual == sorted(brute_force.find_near_duplicate_groups(rows, 5, 80))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(5, 200)
    rows = [
        *make_edge_case_rows(),
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 2, 1)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = collect_sorted_tuples(deduplicated_df)
    assert set(actual) <= set(collect_sorted_tuples(docs_df))
    dropped_counts = Counter(doc_id for doc_id, _ in rows) - Counter(
        row[0] for row in actual
    )
    assert dropped_counts == {2: 1, 3: 1, 1005: 1, 1010: 1, None: 1}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_groups_match_brute_force(spark, corpus, corpus_rows):
    expected = brute_force.find_near_duplicate_groups(corpus_rows, 3, 85)
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, corpus)
    ) == sorted(expected)
