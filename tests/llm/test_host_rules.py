"""Tests for document quality rules, the host prior and the combined filtering decision."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.corpus import read_table
from paystrata.llm.host_rules import (
    extract_domain,
    drop_rejected,
    fit_prior,
    evaluate_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_text_stats_match_expected_values(spark):
    text = "a b c #d\n \n \na b c #d\nx y é|\n"
    assert collect_sorted_tuples(
        evaluate_documents(make_documents_df(spark, [(1, text)])), *COUNT_COLUMNS
    ) == [(11, 14, 3, 1, 8)]


def test_text_stats_match_brute_force_on_edge_cases(spark, either_mode):
    rows = [*make_edge_case_rows(), (1, "a a a"), (2, "a a a a"), (3, "x\r\nx\nx\r")]
    result_df = evaluate_documents(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS)
    ) == Counter(expected)


def test_values_exactly_at_threshold_pass(spark):
    repeated_text = make_distinct_words(15, "r")
    rows = [
        (1, make_distinct_words(49)),
        (2, make_distinct_words(50)),
        (3, f"{repeated_text} {make_distinct_words(30)} {repeated_text}"),
        (4, f"{repeated_text} {make_distinct_words(29)} {repeated_text}"),
        (5, make_distinct_words(100) + "#" * 25),
        (6, make_distinct_words(100) + "#" * 26),
    ]
    result_df = evaluate_documents(make_documents_df(spark, rows, [None]))
    assert collect_sorted_tuples(result_df, "doc_id", "failed_rules", "kept") == [
        (1, ["too_short"], False),
        (2, [], True),
        (3, [], True),
        (4, ["repetitive"], False),
        (5, [], True),
        (6, ["symbols"], False),
    ]


def test_blocks_host_only_with_sufficient_evidence(spark, either_scale):
    host_counts = {f"good{n}": (2, 18) for n in range(10)} | {
        "farm": (36, 4),
        "unlucky": (3, 1),
    }
    pages = [
        (host, "junk" if n < n_bad else generate_text(n, 60))
        for host, (n_bad, n_good) in host_counts.items()
        for n in range(n_bad + n_good)
    ]
    docs_df = make_documents_df(
        spark, enumerate(text for _, text in pages), [host for host, _ in pages]
    )
    accepted_counts = Counter(
        row["source"] for row in collect_records(drop_rejected(docs_df))
    )
    assert (
        accepted_counts["farm"],
        accepted_counts["unlucky"],
        accepted_counts["good0"],
    ) == (0, 1, 18)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(6, 24, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failures.tolist()), ["documents", "failures"]
    )
    assert fit_prior(hosts_df) == pytest.approx((0.2, 30), rel=0.15)


def test_extract_domain_normalizes_url_variants(spark):
    sources = [
        "https://www.Example.org/a?b",
        "http://me@example.org:80",
        " example.org",
        "",
        None,
    ]
    row = (
        spark.range(1)
        .select(F.transform(F.lit(sources), lambda source: extract_domain(source)))
        .first()
    )
    assert row[0] == ["example.org"] * 3 + [None, None]


def test_drop_rejected_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(), [None])
    )
    accepted_df = drop_rejected(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert accepted_df.count() == 8 and accepted_df.exceptAll(docs_df).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()


def test_query_computes_stats_and_accepts_high_quality_documents(
    spark, corpus, corpus_rows
):
    result_df = queries.host_quality_rules(spark, corpus)
    stats = [
        (doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in corpus_rows
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in stats]
    assert collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sorted(expected)
    labelled_df = result_df.filter("not base_failed").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.4
