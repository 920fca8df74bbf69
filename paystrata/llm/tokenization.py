"""Encode texts with a tokenizer file, caching the token ids of repeated words.

Most tokenizers pre-tokenize on whitespace and punctuation, and no token crosses those boundaries.
Texts are therefore split into pieces there, and the library encodes each distinct piece once.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paystrata.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    get_run_offsets,
    to_binary,
)
from paystrata.llm.memo import MemoCache

TOKEN_ID_DTYPE = np.dtype("<u4")

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Bytes of text that a task encodes per chunk.
CHUNK_BYTES = 2 * 2**20

_WHITE_SPACE = b" \n"
_PUNCTUATION = b".,;:!?#$%&*"
_PROBE_TEXT = "So: it's  2 o'clock,\n\n \tand Café né. ΟΔΟΣ x=1.5; ok!? a\u00a0 b##c $3 e\u0301 \n"


def _build_byte_mask(values: bytes | range) -> bytes:
    return bytes(byte in values for byte in range(256))


_SPLIT_BEFORE_MASK = _build_byte_mask(_WHITE_SPACE + _PUNCTUATION)


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition, serialized with the job, and its end-of-document token id."""

    definition: str
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str, end_id: int = 0) -> "Encoding":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_count(self) -> int:
        """Return the maximum token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending only ``end_id`` to each text."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _find_split_points(content: np.ndarray) -> np.ndarray:
    """Find offsets of whitespace after a visible character or punctuation after an ASCII letter."""
    positions = (
        np.flatnonzero(
            np.frombuffer(content.tobytes().translate(_SPLIT_BEFORE_MASK), bool)[2:]
        )
        + 2
    )
    current = content[positions]
    previous = content[positions - 1]
    lead = content[positions - 2]
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    return positions[after_letter | (after_visible & (current <= 0x20))]


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = MemoCache(self._encode_pieces)
        # Fall back to encoding whole texts if splitting changes the probe text's token ids.
        self._cuts = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        is_start = np.zeros(len(content), bool)
        is_start[text_offsets[text_offsets < len(content)]] = True
        if self._cuts:
            is_start[_find_split_points(content)] = True
        piece_offsets = get_run_offsets(is_start)
        pieces = to_binary(content, piece_offsets).dictionary_encode()
        encoded_pieces = self._ids_of(pieces.dictionary)
        ids, token_offsets = from_binary(
            encoded_pieces.take(pieces.indices), TOKEN_ID_DTYPE
        )
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _encode_pieces(self, pieces: np.ndarray) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pieces)
        )
        return to_binary(
            np.array(encoded.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
