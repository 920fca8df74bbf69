"""Tests for rule ensemble training and document scoring."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.corpus import read_table
from paystrata.llm.lasso import fit_lasso_logistic
from paystrata.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    TrainingConfig,
    fit_rule_ensemble,
    score_documents,
    parse_tree_paths,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_records, collect_sorted_tuples

TREE_DEBUG_STRING = """  Tree 0 (weight 1.0):
    If (feature 0 <= 2.0)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 2.0)
     Predict: 0.0
"""


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def example(seed: int) -> str:
    """Generate prose, or symbol-heavy or repetitive text when the seed is a multiple of three."""
    text = generate_text(seed, 60 + seed % 50)
    low_quality_text = text.replace(" ", " | ") if seed % 2 else text[:40] * 12
    return text if seed % 3 else low_quality_text


def test_parses_one_rule_per_tree_node():
    rules = [
        " and ".join(map(str, rule))
        for rule in parse_tree_paths(TREE_DEBUG_STRING, ["x"])
    ]
    assert rules == ["x <= 2", "x <= 0.0001", "x <= 2 and x > 0.0001", "x > 2"]


def test_lasso_satisfies_kkt_conditions_and_ignores_noise():
    rng = np.random.default_rng(0)
    features = (rng.random((3000, 12)) < 0.4).astype(float)
    features[:, 2] = features[:, 0]
    sample_counts = rng.integers(1, 5, len(features))
    positives = rng.binomial(
        sample_counts, 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    )
    intercept, weights = fit_lasso_logistic(
        features, positives, sample_counts, penalty=0.01
    )
    residuals = positives - sample_counts / (
        1 + np.exp(-intercept - features @ weights)
    )
    gradient = residuals @ features / sample_counts.sum()
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.01, -0.01], abs=5e-4)
        and np.abs(gradient[3:]).max() < 0.01
    )


def test_fixed_model_scores_edge_cases_without_python_udfs(spark, either_mode):
    rule = (Condition("log_words", True, 3.0), Condition("repeated_pairs", False, 0.9))
    model = RuleEnsemble(-1.0, {rule: 3.0})
    scored_df = score_documents(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    )
    scores = [round(score, 4) for (score,) in collect_sorted_tuples(scored_df, "score")]
    assert scores == [0.2689] * 9 + [0.8808] * 8
    assert "Python" not in plan_of(scored_df)
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_sparse_model_classifies_held_out_documents(spark):
    rows = [(doc_id, example(doc_id)) for doc_id in range(400)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *make_edge_case_rows()])
    )
    training_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (1001, 0),
        (1002, None),
        (1003, 7),
        (1010, 0),
        (1010, 1),
        (9999, 1),
    ]
    model = fit_rule_ensemble(
        docs_df,
        make_labels_df(spark, training_labels + edge_case_labels),
        TrainingConfig(max_labels=250),
    )
    assert 0 < len(model.weights) < 40 and len(model.describe().splitlines()) > 1
    held_out_scores = collect_sorted_tuples(
        score_documents(docs_df.filter("doc_id between 300 and 399"), model)
    )
    assert [score >= 0.7 for _, score in held_out_scores] == [
        doc_id % 3 > 0 for doc_id, _ in held_out_scores
    ]


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_smoothed_positive_rate_without_signal(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "same"), (2, "same")])
    model = fit_rule_ensemble(docs_df, make_labels_df(spark, known))
    assert score_documents(docs_df, model).first().score == pytest.approx(score)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert score_documents(
        docs_df, fit_rule_ensemble(docs_df, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, corpus):
    scored_df = queries.quality_scores(spark, corpus)
    rows = collect_records(
        scored_df.join(read_table(spark, corpus, "labels"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["predicted"] == row["quality"] for row in rows if row["held_out"]]
    assert sum(is_correct) > 0.95 * len(is_correct)
    assert scored_df.filter(~F.col("score").between(0, 1)).isEmpty()
