"""Tests for assignment lexing and literal scoring. All credentials here are fake."""

import hashlib
import random
from collections import Counter

import pytest

from paystrata.llm import queries
from paystrata.llm.assignments import lex_assignments
from paystrata.llm.literal_scores import score_literals
from paystrata.llm.secrets import LEXED_KIND, find_secrets, mask_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

PEM = "-----BEGIN TEST KEY-----\n    Xk29fjQ7\n    -----END TEST KEY-----"

SECRET_LITERAL_CASES = {
    f'private_key = """{PEM}"""': [PEM],
    "define('DB_PASSWORD', 'Xk29fjQ7');": ["Xk29fjQ7"],
    '#define API_KEY "Xk29fjQ7"': ["Xk29fjQ7"],
    "FROM base\nENV DB_PASSWORD Xk29fjQ7": ["Xk29fjQ7"],
    'db.setPassword("Xk29fjQ7").setTitle("Xk29fjQ8")': ["Xk29fjQ7"],
    'columns("password", "lastLogin1")': [],
    'é😀 tmp = "Xk29fjQ7"\nother = tmp\ndb_password = other': ["Xk29fjQ7"],
    'a = "Xk2"\nclient_secret = a + "9fjQ7"': ["Xk2", "9fjQ7"],
    'tmp = "Xk29fjQ7"\ntmp = read()\npassword = tmp': [],
    '{"authToken": "Xk29 fjQ7", "title": "Xk29fjQ8"}': ["Xk29 fjQ7"],
    'url = "Server=db;Pwd=Xk29fjQ7;"': ["Xk29fjQ7"],
    "<signingKey>Xk29fjQ7</signingKey>": ["Xk29fjQ7"],
    'password = "changeme"; token = "<your token>"; secret = "abc"': [],
    'password_file = "/run/Keys/db1"; tokenizer = "Bpe50k"': [],
    "The secret: Patience is all.": [],
}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a = 'x' # b: y", [("a", ["x"]), ("b", ["y"])]),
        ('key: str = "x\\"y"', [("key", ['x\\"y'])]),
        (
            'conf["a"] = `x`; b := "y"; \'c\' => z',
            [("a", ["x"]), ("b", ["y"]), ("c", ["z"])],
        ),
        ("run --api-key=x", [("api-key", ["x"])]),
        ('A=x\nB="${A}"\nC=$B\nD=$UNSET', [("A", ["x"]), ("B", ["x"]), ("C", ["x"])]),
        ("a == b; see http://example.org; c = env['d']", []),
        ('a = "never closed', []),
        ('a = """x\n"y"\n"""; b = a', [("a", ['x\n"y"\n']), ("b", ['x\n"y"\n'])]),
        ("- name: A\n  value: x\n- name: B", [("A", ["x"]), ("name", ["B"])]),
        (
            '<add key="a" value="x"/> {"name": "b", "value": "y"}',
            [("a", ["x"]), ("b", ["y"])],
        ),
        (
            'a = "x"; os.getenv("B", a); c.setD(a)',
            [("a", ["x"]), ("B", ["x"]), ("D", ["x"])],
        ),
        ('set_login(user="x", pwd="y")', [("user", ["x"]), ("pwd", ["y"])]),
        ("We define terms here, and ENV too.", []),
    ],
)
def test_lexer_extracts_names_and_propagates_constants(text, expected):
    actual = [
        (name, [literal.value for literal in literals])
        for name, literals in lex_assignments(text)
    ]
    assert actual == expected


def test_reports_literals_assigned_to_sensitive_names(spark, either_mode):
    texts = list(SECRET_LITERAL_CASES)
    actual = {
        (text := texts[row["doc_id"]]): [
            text[span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == LEXED_KIND
        ]
        for row in collect_records(
            find_secrets(make_documents_df(spark, enumerate(texts)))
        )
    }
    assert actual == SECRET_LITERAL_CASES


def test_target_ties_resolve_to_first_name(spark):
    docs_df = make_documents_df(
        spark, [(1, 'secret = "Xk29fjQ7"\npassword = secret\nsalt = secret')]
    )
    spans = find_secrets(docs_df).first().spans
    assert [span.target for span in spans if span.kind == LEXED_KIND] == ["password"]


@pytest.mark.parametrize(
    "text, literals",
    [
        pytest.param(f'a = "{"Xk29fjQ7" * 10_000}"', 1, id="very long"),
        pytest.param(
            'a = "Xk29"' + '\na = a + "fjQ7"' * 20_000, 20_001, id="very many parts"
        ),
        pytest.param(
            'a = "Xk29"' + "\na = a + a" * 20_000, 1, id="doubled again and again"
        ),
    ],
)
def test_large_constants_propagate_to_target(text, literals):
    scored_literals = score_literals(f"{text}\nprivate_key = a")
    assert [literal["target"] for literal in scored_literals] == [
        "private_key"
    ] * literals


def test_baseline_spans_match_reference_patterns(spark):
    fragments = [
        "Token",
        "API_KEY",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "abc123def0",
        "AKIA",
        "ZZZZ99",
        "😀",
    ]
    random_rows = [
        (seed, "".join(random.Random(seed).choices(fragments, k=200)))
        for seed in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (300, "token=abc123 " * 3000),
        (301, "a=" * 20_000),
    ]
    actual = [
        (
            row["doc_id"],
            *[tuple(span.values())[:3] for span in row["spans"] if not span["target"]],
        )
        for row in collect_records(
            find_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
        )
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force.find_baseline_secrets(text)) for doc_id, text in rows
    )


def test_masking_preserves_surrounding_text(spark):
    docs_df = make_documents_df(spark, [(1, 'x = "Xk29fjQ7"; pwd = x'), (2, None)])
    masked = collect_sorted_tuples(mask_secrets(docs_df), "doc_id", "text")
    assert masked == [(1, 'x = "[LITERAL]"; pwd = x'), (2, None)]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_secret_scan_query_hashes_baseline_spans(spark, corpus, corpus_rows):
    def hash_baseline_spans(text):
        serialized = ",".join(
            ":".join(map(str, span)) for span in brute_force.find_baseline_secrets(text)
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    actual = collect_sorted_tuples(
        queries.secret_scan(spark, corpus), "doc_id", "base_sha256"
    )
    assert actual == sorted(
        (doc_id, hash_baseline_spans(text)) for doc_id, text in corpus_rows
    )
