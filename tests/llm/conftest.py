"""Shared corpus and tokenizer fixtures."""

import os

import pyarrow.parquet as pq
import pytest

from paystrata.llm.tokenization import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    Encoding,
    tokenizer_file,
)
from tests.llm.corpora import DocumentRow


@pytest.fixture(scope="session")
def corpus(extracts) -> str:
    """Return the directory containing the realistic test tables."""
    return str(extracts["realistic"])


@pytest.fixture(scope="session")
def corpus_rows(corpus: str) -> list[DocumentRow]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def _load_encoding(name: str) -> Encoding:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"{name} is in the folder that TOKENIZER_DIR must name")
    return Encoding.from_file(tokenizer_file(name))


@pytest.fixture(scope="session")
def byte_encoding() -> Encoding:
    return _load_encoding(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_encoding() -> Encoding:
    return _load_encoding(WORD_TOKENIZER)
