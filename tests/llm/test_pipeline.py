"""End-to-end tests for the corpus pipeline. All personal data is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paystrata.llm.tokenization import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records
from tests.test_lost_executors import losing_shuffle_output

pytestmark = pytest.mark.slow

BENCHMARK_QUESTION = generate_text(99, 25)


def write_corpus(spark, corpus_dir, rows) -> str:
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, [None]))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_all_stages_despite_executor_loss(spark, tmp_path, word_encoding):
    rows = [
        (1, generate_text(1, 300)),
        (2, replace_random_words(generate_text(1, 300), 0, 2)),
        (3, generate_text(3, 100).replace(" ", " | ")),
        (4, f"{generate_text(4, 100)} {BENCHMARK_QUESTION}"),
        (5, f"{generate_text(5, 100)} ann@mail.example.com"),
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    with losing_shuffle_output(spark):
        chunks = collect_records(corpus_pipeline.run(spark, corpus_dir))
    first_chunks = sorted(
        (chunk["doc_id"] or 0, chunk["ids"]) for chunk in chunks if not chunk["piece"]
    )
    assert [doc_id for doc_id, _ in first_chunks] == [
        -5,
        0,
        1,
        5,
        1007,
        1010,
        1011,
        1011,
    ]
    masked_tokens = Tokenizer.from_str(word_encoding.definition).encode(
        f"{generate_text(5, 100)} [EMAIL]"
    )
    assert np.frombuffer(dict(first_chunks)[5], TOKEN_ID_DTYPE).tolist() == [
        *masked_tokens.ids,
        0,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
