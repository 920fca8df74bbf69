"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
from collections import Counter

from paystrata.llm import queries
from paystrata.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_records, collect_sorted_tuples

MASKING_CASES = {
    "😀é write to ann.lee@mail.example.com.": "😀é write to [EMAIL].",
    "a@b.example_c@d.example": "[EMAIL][EMAIL]",
    "\ufefffrom 192.0.2.255\ufeff, not 192.0.2.256": "\ufefffrom [IP]\ufeff, not 192.0.2.256",
    "4111 1111 1111 1111 and 4111111111111112": "[CARD] and 4111111111111112",
    "1234567890123456 4111111111111111": "1234567890123456 [CARD]",
    "order 1234567890123456 4111111111111111": "order 1234567890123456 4111111111111111",
    "order 4111111111111111": "order [CARD]",
    "+1 (202) 555-0100 4111111111111111": "[PHONE] [CARD]",
    "+44 20 7946 0000 or +1 555": "[PHONE] or +1 555",
    "call 202-555-0100": "call [PHONE]",
    "part 202-555-0100": "part 202-555-0100",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": "[IBAN], GB83WEST12345698765432",
    "BE68 5390 0754 7034 BIC ABCDBEBB": "[IBAN] BIC ABCDBEBB",
    "ES91 2100 0418 4502 0005 1332 EUR 20": "[IBAN] EUR 20",
    "BE68539007547034 2024, BE68 5390 0754 70345": "[IBAN] 2024, BE68 5390 0754 70345",
    "from 2001:db8::8a2e:370:7334.": "from [IP].",
    "[2001:DB8:0:0:0:0:0:1]:443": "[[IP]]:443",
    "2001:db8::1::2 x[2000::2] 2024:01:02:10": "2001:db8::1::2 x[2000::2] 2024:01:02:10",
    "SSN 123-45-6789, SSN 000-45-6789": "SSN [SSN], SSN 000-45-6789",
    "item 123-45-6789": "item 123-45-6789",
    "to root@192.0.2.1 100%": "to [EMAIL] 100%",
    "": "",
    None: None,
}


def generate_fuzz_text(seed: int) -> str:
    fragments = ["4111111111111111", "0", "25", "256", "007", ".", ".1", *"- +(@a😀"]
    return "".join(random.Random(seed).choices(fragments, k=150))


def test_masks_pii_based_on_checksums_and_context(spark, either_mode):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(MASKING_CASES))
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, text and len(text))
        for doc_id, text in enumerate(MASKING_CASES.values())
    ]
    actual = collect_sorted_tuples(masked_df, "doc_id", "text", "n_chars")
    assert [
        (doc_id, text, text and length) for doc_id, text, length in actual
    ] == expected


def test_context_words_adjust_score(spark):
    texts = [
        "visa 4111111111111111",
        "4111111111111111",
        "4111111111111111 is the serial",
    ]
    actual = collect_sorted_tuples(
        find_personal_data(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "spans.score",
    )
    assert actual == [(0, [1.0]), (1, [0.7]), (2, [0.4])]


def test_baseline_spans_match_reference_regexes(spark):
    stress_rows = [(1, "192.0.2.1 a@b.example " * 3000), (2, "a@b" + ".c" * 20_000)]
    stress_rows += [(300, "2001:" * 20_000 + "2001x")]
    rows = [
        *make_edge_case_rows(),
        *stress_rows,
        *[(seed, generate_fuzz_text(seed)) for seed in range(3, 300)],
    ]
    actual = [
        (
            row["doc_id"],
            *[
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["base"]
            ],
        )
        for row in collect_records(
            find_personal_data(with_conflicting_columns(make_documents_df(spark, rows)))
        )
    ]
    expected = [(doc_id, *brute_force.find_baseline_pii(text)) for doc_id, text in rows]
    assert Counter(actual) == Counter(expected)


def test_rows_without_pii_are_unchanged(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assert collect_sorted_tuples(mask_personal_data(docs_df)) == collect_sorted_tuples(
        docs_df
    )
    assert mask_personal_data(make_documents_df(spark, [])).isEmpty()


def test_query_hashes_baseline_spans_without_python_udfs(spark, corpus, corpus_rows):
    def summarize_pii(text):
        spans = brute_force.find_baseline_pii(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            sum(span[0] == "card" for span in spans),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.personal_data_scan(spark, corpus)
    expected = [(doc_id, *summarize_pii(text)) for doc_id, text in corpus_rows]
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_card", "base_sha256"
    ) == sorted(expected)
    assert "Python" not in plan_of(result_df)
