"""In-memory suffix sorting within a single task."""

from collections.abc import Iterator

import numpy as np

from paystrata.llm.arrays import changes, offsets_to_row_indices, get_run_offsets

WORD_BYTES = 8

# A difference cover: every residue modulo the period is the difference of two of these values.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SHIFT_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _TieGroups:
    """Sorts positions by successive keys, tracking the groups that are still tied."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray):
        by_key = np.argsort(keys)
        self.order = positions[by_key]
        self.begins = changes(keys[by_key])
        self.slots = np.arange(len(positions))
        self._forget_settled(self.begins)

    def __bool__(self) -> bool:
        return len(self.slots) > 0

    def _forget_settled(self, is_start: np.ndarray) -> None:
        self.slots = self.slots[~(is_start & np.roll(is_start, -1))]

    def tied(self) -> np.ndarray:
        return self.order[self.slots]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys``, which holds one key per ``tied`` position."""
        is_start = self.begins[self.slots]
        group_ids = np.cumsum(is_start)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[changes(keys) & ~is_start]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_key = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.order[self.slots[to_sort]] = self.order[self.slots[by_key]]
        keys[to_sort] = keys[by_key]
        is_start |= changes(keys)
        self.begins[self.slots] = is_start
        self._forget_settled(is_start)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of an integer sequence by prefix doubling."""
    size = len(symbols)
    slots = np.arange(size)
    ties = _TieGroups(slots, symbols)
    ranks, prefix_length = np.full(size + 1, -1), 1
    while ties:
        ranks[ties.order[slots]] = np.maximum.accumulate(slots * ties.begins[slots])
        slots = ties.slots
        ties.refine(ranks[np.minimum(ties.tied() + prefix_length, size)])
        prefix_length *= 2
    return ties.order


class CoverSorter:
    """Blockwise suffix sorting of bytes with a difference cover, based on Karkkainen (2007).

    Only suffixes that start in the cover (7 of every 32) are ranked up front. Any two suffixes
    can be moved into the cover by a common shift smaller than the period. If their first
    ``PERIOD`` bytes match, one rank comparison therefore decides their order, however long their
    common prefix is. This allows each bucket of suffixes to be sorted independently. The text is
    treated as zero-padded at the end.
    """

    def __init__(self, text: np.ndarray):
        num_periods = len(text) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD + WORD_BYTES, np.uint8)
        padded[: len(text)] = text
        self._words = np.ndarray(len(padded) - WORD_BYTES, "<u8", padded, strides=1)

        sample = (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        by_period = self._sort_by_period(sample)
        # One row of block ranks per cover residue, ending in a sentinel smaller than any rank.
        block_ranks = np.zeros((len(DIFFERENCE_COVER), num_periods + 1), np.int32)
        block_ranks[:, -1] = -np.arange(len(DIFFERENCE_COVER))
        block_ranks[self._in_sample(by_period.order)] = np.cumsum(by_period.begins)
        self._ranks = np.empty_like(block_ranks)
        self._ranks.ravel()[suffix_array(block_ranks.ravel())] = np.arange(
            block_ranks.size
        )

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as an integer that preserves lexicographic order."""
        return self._words[positions].byteswap()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the positions in suffix order, in buckets of roughly ``bucket_size``.

        Suffixes that share their first eight bytes go into the same bucket.
        """
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(np.sort(self.word_at(positions[::stride]))[64::64])
        bucket_ids = np.empty(len(positions), np.min_scalar_type(len(splitters)))
        for start in range(0, len(positions), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = np.searchsorted(
                splitters, self.word_at(positions[chunk])
            )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(positions[bucket_ids == bucket_id])

    @staticmethod
    def _in_sample(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _COVER_INDEX[positions % PERIOD], positions // PERIOD

    def _sort_by_period(self, positions: np.ndarray) -> _TieGroups:
        ties = _TieGroups(positions, self.word_at(positions))
        for depth in range(WORD_BYTES, PERIOD, WORD_BYTES):
            ties.refine(self.word_at(ties.tied() + depth))
        return ties

    def _sort_bucket(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tie groups at once."""
        ties = self._sort_by_period(positions)
        rng = np.random.default_rng(0)
        while ties:
            tied, offsets = ties.tied(), get_run_offsets(ties.begins[ties.slots])
            pivot = tied[rng.integers(offsets[:-1], offsets[1:])][
                offsets_to_row_indices(offsets)
            ]
            shift = _COMMON_SHIFT[tied % PERIOD, pivot % PERIOD]
            tied_ranks, pivot_ranks = (
                self._ranks[self._in_sample(pos + shift)] for pos in (tied, pivot)
            )
            ties.refine(np.sign(tied_ranks - pivot_ranks))
        return ties.order
