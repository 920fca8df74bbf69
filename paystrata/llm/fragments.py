"""Split text into fragments so that identical windows can be shuffled to the same task.

A window is a fixed-width byte substring. Its anchor is its minimizer: the minimum hash of the
shorter substrings within it, which depends only on the window's content. Adjacent windows usually
share an anchor and are grouped into a single fragment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paystrata.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    mix64,
    concat_ranges,
    get_run_offsets,
    to_binary,
)
from paystrata.llm.suffixes import WORD_BYTES

MAX_WINDOWS = np.iinfo(np.int8).max

# Hash and copy text in chunks of this many positions so the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: start offset (``place``), count (``windows``) and ``anchor``."""

    place: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def word_offsets(width: int) -> list[int]:
    """Return the offsets of the 8-byte words that exactly cover a window."""
    return [*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES]


def _words(text: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(text) - WORD_BYTES + 1, 0), "<u8", text, strides=1)


def _compute_minimizers(text: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about half its width."""
    n_words = max(width // (2 * WORD_BYTES), 1)
    word_hashes = mix64(_words(text).copy())
    hashes = word_hashes[: len(text) - n_words * WORD_BYTES + 1]
    for i in range(1, n_words):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[i * WORD_BYTES :][: len(hashes)]
        )
    covered = 1
    n_substrings = width - n_words * WORD_BYTES + 1
    while covered < n_substrings:
        step = min(covered, n_substrings - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def find_anchored_runs(text: np.ndarray, offsets: np.ndarray, width: int) -> WindowRuns:
    """Group consecutive windows by anchor, excluding windows that cross a row boundary."""
    # Also split runs at each row start and where windows begin to cross into the next row.
    splits = np.sort(np.concatenate([offsets, offsets - width + 1]))
    chunk_runs = [
        WindowRuns(np.empty(0, np.int32), np.empty(0, np.int8), np.empty(0, np.uint64))
    ]
    for start in range(0, len(text) - width + 1, _CHUNK_SIZE):
        minimizers = _compute_minimizers(
            text[start : start + _CHUNK_SIZE + width - 1], width
        )
        is_run_start = changes(minimizers)
        is_run_start[
            splits[slice(*np.searchsorted(splits, [start, start + len(minimizers)]))]
            - start
        ] = True
        run_offsets = get_run_offsets(is_run_start)
        n_splits = (np.diff(run_offsets) - 1) // MAX_WINDOWS
        is_run_start[
            np.repeat(run_offsets[:-1], n_splits)
            + concat_ranges(1, n_splits) * MAX_WINDOWS
        ] = True
        run_offsets = get_run_offsets(is_run_start)
        pos = start + run_offsets[:-1]
        within_row = pos + width <= offsets[np.searchsorted(offsets, pos, side="right")]
        columns = (
            pos.astype(np.int32),
            np.diff(run_offsets).astype(np.int8),
            mix64(minimizers[run_offsets[:-1]]),
        )
        chunk_runs.append(WindowRuns(*(values[within_row] for values in columns)))
    return WindowRuns(*map(np.concatenate, zip(*chunk_runs)))


def extract_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping substrings into an Arrow binary array."""
    chunks = [
        slice(i, i + _CHUNK_SIZE // 16)
        for i in range(0, len(starts), _CHUNK_SIZE // 16)
    ]
    parts = [text[concat_ranges(starts[chunk], lengths[chunk])] for chunk in chunks]
    return to_binary(np.concatenate([text[:0], *parts]), lengths_to_offsets(lengths))


def explode_windows(fragments: pa.Table, width: int) -> pa.Table:
    """Explode fragments into one row per window, using the full window's hash as its anchor."""
    text, offsets = from_binary(fragments["text"])
    window_counts = fragments["windows"].to_numpy()
    starts = concat_ranges(offsets[:-1], window_counts)
    anchor = np.zeros(len(starts), np.uint64)
    for word_offset in word_offsets(width):
        anchor = mix64(anchor + _words(text)[starts + word_offset])
    return pa.table(
        {
            "place": concat_ranges(fragments["place"].to_numpy(), window_counts).astype(
                np.int32
            ),
            "windows": np.ones(len(starts), np.int8),
            "anchor": anchor,
            "owner": np.repeat(fragments["owner"].to_numpy(), window_counts),
            "text": extract_substrings(text, starts, np.full(len(starts), width)),
        }
    )


def min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element. Group IDs must be contiguous from 0."""
    group_min = np.full(len(values), np.iinfo(values.dtype).max)
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def split_duplicates(fragments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split fragments into those with the lowest ``owner`` per ``text`` and their duplicates."""
    group_ids = (
        fragments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    owner = fragments["owner"].to_numpy()
    is_duplicate = owner > min_per_group(owner, group_ids)
    return fragments.filter(~is_duplicate), fragments.drop_columns("text").filter(
        is_duplicate
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping ranges. Ranges that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]
