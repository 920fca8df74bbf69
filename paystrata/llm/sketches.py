"""Bottom-k sketches of word shingles and pairwise text similarity within a single task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from paystrata.llm.arrays import (
    lengths_to_offsets,
    changes,
    mix64,
    offsets_to_row_indices,
    iter_batch_slices,
    concat_ranges,
    split_words,
    to_binary,
    to_lists,
    to_struct_array,
)
from paystrata.llm.expressions import NON_WHITESPACE_WORD

SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "retained": pa.list_(pa.int64())})

# Bytes of text that a task shingles per chunk.
CHUNK_BYTES = 2 * 2**20

_POSTING_LISTS_PER_BATCH = 4096


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A sketch retains the ``sketch_size`` smallest values of a single hash function. For a pair
    exactly at the threshold, the sketch filters have a false negative rate below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of hashes that matching texts share among the bottom k of their union."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(sum(tail <= self.miss_chance for tail in accumulate(pmf)), 1)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        return _Shingles(texts, self.shingle_words).hashed_sets()

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle count and the bottom-k hashes of each text."""
        sizes, retained = [], [np.empty(0, np.int64)]
        for rows in iter_batch_slices(texts, CHUNK_BYTES):
            for hashes in self.hashed_sets(texts[rows]):
                sizes.append(len(hashes))
                retained.append(hashes[: self.sketch_size].copy())
        sizes = np.array(sizes, np.int64)
        sketches = to_lists(
            np.concatenate(retained),
            lengths_to_offsets(np.minimum(sizes, self.sketch_size)),
        )
        return to_struct_array(n_shingles=sizes, retained=sketches)

    def links(self, texts: pa.Array, pair_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that meet the similarity threshold.

        In both matrices, rows correspond to the leading texts and columns to the trailing texts.
        """
        shingles = _Shingles(texts, self.shingle_words)
        sketches = [hashes[: self.sketch_size] for hashes in shingles.hashed_sets()]
        candidates = pair_mask & (
            self._estimates(sketches, pair_mask.shape) >= self.least_overlap
        )
        if not candidates.any():
            return candidates
        sets = shingles.exact_sets()
        sizes = np.array([len(ids) for ids in sets])
        intersection = _intersection_counts(sets, pair_mask.shape)
        union = (
            sizes[: pair_mask.shape[0], None]
            + sizes[-pair_mask.shape[1] :]
            - intersection
        )
        return candidates & (100 * intersection >= self.percent * union)

    def _estimates(
        self, sketches: list[np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Estimate each pair's Jaccard similarity from its union sketch, scaled by the sketch size.

        Two sketches cover every hash in the union up to the smaller of their maximum values.
        """
        size = self.sketch_size
        max_hash = np.iinfo(np.int64).max
        limits = np.array(
            [hashes[-1] if len(hashes) == size else max_hash for hashes in sketches]
        )

        def count_within_limits(left: slice, right: slice) -> np.ndarray:
            return np.array(
                [
                    hashes.searchsorted(limits[right], "right")
                    for hashes in sketches[left]
                ]
            )

        rows = slice(shape[0])
        columns = slice(-shape[1], None)
        overlap = _intersection_counts(sketches, shape)
        return (
            size
            * overlap
            / (
                count_within_limits(rows, columns)
                + count_within_limits(columns, rows).T
                - overlap
            )
        )


def _intersection_counts(sets: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Compute intersection sizes between the leading and trailing sets using posting lists."""
    values = np.concatenate(sets)
    by_value = np.argsort(values)
    set_ids = offsets_to_row_indices(
        lengths_to_offsets([len(items) for items in sets])
    )[by_value]
    is_start = changes(values[by_value])
    is_shared = ~(is_start & np.roll(is_start, -1))
    set_ids = set_ids[is_shared]
    list_ids = np.cumsum(is_start[is_shared]) - 1
    counts = np.zeros(shape, np.int64)
    batch_starts = np.flatnonzero(changes(list_ids // _POSTING_LISTS_PER_BATCH))
    for start, stop in pairwise([*batch_starts, len(set_ids)]):
        batch_list_ids = list_ids[start:stop] % _POSTING_LISTS_PER_BATCH
        incidence = np.zeros((len(sets), batch_list_ids[-1] + 1), np.float32)
        incidence[set_ids[start:stop], batch_list_ids] = 1
        counts += (incidence[: shape[0]] @ incidence[-shape[1] :].T).astype(np.int64)
    return counts


class _Shingles:
    """Word shingles for a batch of texts. Short, non-empty texts are padded to one full shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words, offsets = split_words(texts, NON_WHITESPACE_WORD)
        encoded = words.dictionary_encode()
        word_counts = np.diff(offsets)
        padding = np.maximum(width - word_counts, 0) * (word_counts > 0)
        shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
        self._vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
        self._words = np.insert(
            encoded.indices.to_numpy(), np.repeat(offsets[1:], padding), -1
        )
        self._starts = concat_ranges(
            lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        self._bounds = lengths_to_offsets(shingle_counts)
        self._width = width

    def hashed_sets(self) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._vocabulary), np.uint64
        )[self._words]
        hashes = np.zeros(len(self._starts), np.uint64)
        for offset in range(self._width):
            hashes = mix64(hashes + word_hashes[offset:][self._starts])
        return self._sets(hashes.view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return the distinct shingles of each text as collision-free integer ids."""
        word_ids = self._words[self._starts[:, None] + np.arange(self._width)]
        shingles = to_binary(
            word_ids.ravel(), np.arange(len(word_ids) + 1) * self._width
        )
        return self._sets(shingles.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_rows = (
            np.sort(values[start:stop])
            for start, stop in pairwise(self._bounds.tolist())
        )
        return [row[changes(row)] for row in sorted_rows]
