"""Tests for tokenization, variable-byte encoding and token file round trips."""

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paystrata.llm import queries, varbyte
from paystrata.llm.token_files import parse_shard, read_token_files, write_token_files
from paystrata.llm.tokenization import TOKEN_ID_DTYPE, Encoding
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aZé😀 \n\t\u00a0\u2003\u0085\u0301.,!'#5Σ",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoding: Encoding, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_str(encoding.definition)
    ids_per_text = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 0], TOKEN_ID_DTYPE).tobytes() for ids in ids_per_text]


@pytest.mark.parametrize("name", ["byte_encoding", "word_encoding"])
def test_chunked_encoding_matches_full_text_encoding(name, request):
    encoding = request.getfixturevalue(name)
    tokenizer = Tokenizer.from_str(encoding.definition)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoding.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_split_sensitive_tokenizer_encodes_full_texts(byte_encoding):
    definition = json.loads(byte_encoding.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoding = Encoding(json.dumps(definition))
    text = generate_text(1, 50)
    assert [encoding.encode(pa.array([text]))[0].tobytes()] == encode_texts(
        encoding, [text]
    )


def test_varbyte_control_and_data_bytes_match_known_values():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**32 - 1]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * varbyte.GROUP_SIZE)))
def test_varbyte_round_trip(groups):
    numbers = np.array(groups, np.uint32).ravel()
    assert varbyte.decode(*varbyte.encode(numbers)).tolist() == numbers.tolist()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, byte_encoding):
    rows = [
        *make_edge_case_rows(),
        *[(n * 7 % 100, generate_text(n, 40)) for n in range(100)],
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        output_dir,
        byte_encoding,
        500,
    )
    actual = collect_sorted_tuples(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, ids = zip(*actual)
    expected = zip(
        [doc_id for doc_id, _ in rows],
        encode_texts(byte_encoding, [text for _, text in rows]),
    )
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def test_ranks_tokens_by_frequency_and_detects_corruption(
    spark, tmp_path, byte_encoding
):
    docs_df = make_documents_df(spark, [(7, " zebra" * 999)])
    write_token_files(docs_df, str(tmp_path), byte_encoding)
    ids_by_rank = np.fromfile(tmp_path / "vocabulary.bin", TOKEN_ID_DTYPE)
    (content,) = [shard.read_bytes() for shard in tmp_path.glob("*.svb")]
    _, ids, _ = parse_shard(content, ids_by_rank)
    assert ids_by_rank[:3].tolist() == [*sorted(ids[:2]), 0]
    assert len(content) < 1.3 * len(ids)
    with pytest.raises(ValueError, match="damaged"):
        parse_shard(content[:-1] + b"\xff", ids_by_rank)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), byte_encoding)


def test_empty_input_returns_no_rows(spark, tmp_path, byte_encoding):
    write_token_files(make_documents_df(spark, []), str(tmp_path), byte_encoding)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_round_trip_query_reports_checksums_and_start_offsets(
    spark, corpus, corpus_rows, byte_encoding
):
    doc_ids, texts = zip(*sorted(corpus_rows))
    ids = encode_texts(byte_encoding, texts)
    lengths = [len(encoded) // TOKEN_ID_DTYPE.itemsize for encoded in ids]
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, ids)
    )
    assert collect_sorted_tuples(queries.token_file_round_trip(spark, corpus)) == list(
        expected
    )
