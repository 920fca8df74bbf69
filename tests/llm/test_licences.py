"""Tests for licence detection using a rare-word index."""

from collections import Counter

import pytest

from paystrata.llm import queries
from paystrata.llm.licence_texts import TEMPLATES, Template
from paystrata.llm.licences import find_licences, build_rare_word_index, compute_idf
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

BASELINE_PHRASES = (
    ("cc", "by"),
    ("general", "public", "license"),
    ("all", "rights", "reserved"),
)

EXPECTED_LABELS = {
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
    "cc_by_nc_sa": {"cc-by", "cc-by-nc-sa"},
    "MIT License": {"mit"},
    "Das Haus mit Garten hat keine License": set(),
    "All rights are reserved, by cc": set(),
    "All rights reservedé": set(),
    " * is free software; you can redistribute it and/or modify it under the terms of the\n"
    " * GNU General Public License as published by the FSF; either version 2": {
        "gpl",
        "gpl-2.0",
    },
    "Redistribution and use in source and binary forms, with or without modification, are "
    "forbidden provided that the following conditions are met": set(),
}


def find_baseline_phrase_starts(text: str | None) -> list[int]:
    words = tuple(brute_force.tokenize_words(text))
    starts = range(len(words))
    return [
        start
        for start in starts
        for phrase in BASELINE_PHRASES
        if words[start : start + len(phrase)] == phrase
    ]


def test_key_phrases_determine_labels(spark, either_mode):
    records = collect_records(
        find_licences(make_documents_df(spark, enumerate(EXPECTED_LABELS)))
    )
    labels = {
        row["doc_id"]: {match["label"] for match in row["matches"]} for row in records
    }
    assert labels == dict(enumerate(EXPECTED_LABELS.values()))


def test_each_template_matches_at_expected_offset_with_full_score(spark):
    texts = [
        f"{generate_text(n, 30)} {template.text.upper()} {generate_text(n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for row in collect_records(
        find_licences(make_documents_df(spark, enumerate(texts)))
    ):
        matches = [
            (match["label"], match["start"], match["score"]) for match in row["matches"]
        ]
        assert (TEMPLATES[row["doc_id"]].label, 30, 1.0) in matches


def test_index_contains_rarest_words(spark):
    template = Template("made-up", "a b c d e f g h", ("a b c",))
    idf = compute_idf(
        make_documents_df(spark, [(1, "a b c d"), (2, "a d"), (3, "a")]), [template]
    )
    assert set(build_rare_word_index([template], idf)) == set("bcefgh")


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="template"):
        find_licences(
            make_documents_df(spark, []), [Template("made-up", "a b c", ("c a",))]
        )


def test_finds_all_baseline_phrases_in_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "cc cc by by CC-BY " * 500),
        (None, "All rights reserved"),
    ]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            *[match["start"] for match in row["matches"] if match["base"]],
        )
        for row in collect_records(
            find_licences(with_conflicting_columns(make_documents_df(spark, rows)))
        )
    ]
    expected = [
        (
            doc_id,
            len(brute_force.tokenize_words(text)),
            *find_baseline_phrase_starts(text),
        )
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_licences(make_documents_df(spark, [])).isEmpty()


def test_query_reports_baseline_match_offsets(spark, corpus, corpus_rows):
    starts_by_doc = {
        doc_id: find_baseline_phrase_starts(text) for doc_id, text in corpus_rows
    }
    expected = [
        (doc_id, len(starts), min(starts, default=None), max(starts, default=None))
        for doc_id, starts in starts_by_doc.items()
    ]
    result_df = queries.licence_scan(spark, corpus)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_base", "first_word", "last_word"
    ) == sorted(expected)
