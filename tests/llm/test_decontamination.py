"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from paystrata.llm import queries
from paystrata.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(30))


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def words(start: int, stop: int) -> str:
    return " ".join(BENCHMARK_ITEM.split()[start:stop])


def test_finds_expected_hits_and_longest_matches(spark):
    rows = [
        (1, words(0, 9)),
        (2, words(9, 18)),
        (3, f"x {words(5, 15).upper().replace(' ', ', ')} y {words(10, 24)}"),
        (4, f"{words(20, 30)} {words(0, 10)}"),
        (5, "so, short item!"),
    ]
    benchmark_df = make_benchmark_df(spark, [(7, BENCHMARK_ITEM), (8, "Short item")])
    actual = {
        row.doc_id: (
            [tuple(hit) for hit in row.hits],
            row.longest and tuple(row.longest),
        )
        for row in find_contamination(
            make_documents_df(spark, rows), benchmark_df
        ).collect()
    }
    assert actual == {
        1: ([], None),
        2: ([], None),
        3: ([(1, 11, "7"), (12, 26, "7")], (12, 26, "7")),
        4: ([(0, 20, "7")], (0, 10, "7")),
        5: ([(1, 3, "8")], (1, 3, "8")),
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_hits_match_brute_force_on_edge_cases(spark, block_bytes):
    def generate_ab_text(seed, n_words):
        return " ".join(random.Random(seed).choices("ab", k=n_words))

    rows = [*make_edge_case_rows(), *[(n, generate_ab_text(n, 60)) for n in range(60)]]
    items = [(n, generate_ab_text(-n, 5 + 3 * n)) for n in range(1, 8)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "la " * 40),
        (22, "one"),
        (None, generate_text(1010, 20)),
    ] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            frozenset(
                (hit["item_id"], pos)
                for hit in row["hits"]
                for pos in range(hit["start"], hit["end"])
            ),
        )
        for row in collect_records(
            find_contamination(
                docs_df, make_benchmark_df(spark, items), 10, block_bytes
            )
        )
    ]
    expected = [
        (
            doc_id,
            len(brute_force.tokenize_words(text)),
            frozenset(brute_force.find_contaminated_words(text, items, 10)),
        )
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_drops_only_contaminated_documents(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, f"see {words(3, 13)}.")])
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(7, BENCHMARK_ITEM)])
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        docs_df.filter("doc_id is distinct from 1")
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, [(1, BENCHMARK_ITEM), (2, None)])
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 2
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(7, BENCHMARK_ITEM)])
    ).isEmpty()


def test_query_counts_contaminated_words_and_hashes_item_ids(
    spark, corpus, corpus_rows
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    item_ngram_sets = [
        set(brute_force.sliding_windows(tuple(brute_force.tokenize_words(text)), 4))
        for _, text in items
    ]

    def summarize_overlap(text):
        doc_ngrams = set(
            brute_force.sliding_windows(tuple(brute_force.tokenize_words(text)), 4)
        )
        candidates = [
            item
            for item, ngrams in zip(items, item_ngram_sets)
            if not ngrams or ngrams & doc_ngrams
        ]
        hits = brute_force.find_contaminated_words(text, candidates, 10)
        item_ids = sorted({item_id for item_id, _ in hits})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        return len({pos for _, pos in hits}), len(item_ids), digest, bool(hits)

    result_df = queries.benchmark_overlap(spark, corpus)
    expected = sorted(
        (doc_id, *summarize_overlap(text)) for doc_id, text in corpus_rows
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
