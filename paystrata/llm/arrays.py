"""Task-local helpers for ragged arrays, stored as a flat NumPy array plus row ``offsets``."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

_SPACE = b" "


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and row offsets of an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    elements = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return elements, (offsets - offsets[0]) // elements.itemsize


def to_binary(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat elements and row offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * elements.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(elements))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat elements and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_batch_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of a string array, each under ``max_bytes`` not counting its last row."""
    starts = from_binary(values)[1][:-1]
    for start, stop in pairwise(get_run_offsets(changes(starts // max_bytes)).tolist()):
        yield slice(start, stop)


@cache
def _build_translation_table(word_pattern: str) -> bytes:
    chars = [bytes([byte]).lower() for byte in range(256)]
    return b"".join(
        char if re.fullmatch(word_pattern.encode(), char) else _SPACE for char in chars
    )


def split_words(texts: pa.Array, word_pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words and per-text offsets.

    ``word_pattern`` must be a repeated character class that excludes the space character and
    matches all non-ASCII characters.
    """
    data, offsets = from_binary(texts)
    padded = np.insert(data, offsets, ord(_SPACE))
    normalized = padded.tobytes().translate(_build_translation_table(word_pattern))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(_SPACE))
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(normalized.translate(None, _SPACE), np.uint8)
    words = to_binary(word_bytes, lengths_to_offsets(ends - starts))
    return words, np.searchsorted(starts, offsets + np.arange(len(offsets)))
