"""Detect benchmark contamination using suffix arrays of the training text.

Each task processes its documents one shard at a time, builds the shard's suffix array, and binary
searches it for every suffix of every benchmark item. Each document lies within one shard, so the
corpus is never shuffled. A benchmark too large to send to every task is split into blocks.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.arrays import (
    changes,
    offsets_to_row_indices,
    iter_batch_slices,
    concat_ranges,
    get_run_offsets,
    split_words,
    to_lists,
    to_struct_array,
)
from paystrata.llm.corpus import to_document_struct
from paystrata.llm.expressions import (
    ALPHANUMERIC_WORD,
    bind,
    named_struct,
    text_or_empty,
)
from paystrata.llm.suffixes import suffix_array
from paystrata.llm.workers import make_arrow_udf
from paystrata.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 16 * 2**20

_ITEM_OVERHEAD_BYTES = 32
_MATCH_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "item_id": pa.string()}
)
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hits": pa.list_(_MATCH_TYPE),
        "quotes": pa.list_(_MATCH_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hits`` and the ``longest`` verbatim match for each row.

    A hit occurs wherever a document contains ``window_size`` consecutive words of an item's
    ``text``, or all words of a shorter item. ASCII case and ASCII punctuation are ignored. Hits and
    the longest match hold ``start`` and ``end`` word offsets and the ``item_id`` as a string.
    Overlapping or adjacent hits of the same item are merged. ``longest`` breaks ties by earliest
    position and is null if there are no hits.

    Null or empty texts have no words in either input. Null IDs pass through, and duplicate rows
    each get a result. Other columns are ignored. An empty corpus produces no rows, and an empty
    benchmark produces no hits.
    """
    results = _search_documents(
        docs.select("doc_id", "text"), benchmark, window_size, block_bytes
    )
    ranked_matches = F.transform(
        "found.quotes", lambda m: named_struct(rank=m.start - m.end, one=m)
    )
    longest = F.array_min(ranked_matches)["one"].alias("longest")
    return results.select("document.doc_id", "found.n_words", "found.hits", longest)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a hit, preserving all columns."""
    results = _search_documents(docs, benchmark, window_size, BLOCK_BYTES)
    return results.filter(F.size("found.hits") == 0).select("document.*")


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Return each row as a ``document`` struct, with matches from all blocks in ``found``."""
    df = docs.select(to_document_struct(docs.columns))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = make_arrow_udf(
            docs.sparkSession, _TestSet(items, window_size).search, _SEARCH_RESULT_TYPE
        )
        result = search_udf(text_or_empty("document.text"))
        if block_idx:
            df = materialize(df)
            result = bind(
                result,
                lambda block_result: named_struct(
                    n_words=block_result.n_words,
                    hits=F.concat("found.hits", block_result.hits),
                    quotes=F.concat("found.quotes", block_result.quotes),
                ),
            )
        df = df.select("document", result.alias("found"))
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items as one or more tables of about ``block_bytes`` each."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])


class _Matches(NamedTuple):
    """Benchmark suffixes whose first ``length`` words match suffix array range ``[low, high)``."""

    length: int
    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ends_somewhere: np.ndarray


class _SuffixArrayShard:
    """A word-level suffix array over a document shard, encoded with the benchmark vocabulary.

    Out-of-vocabulary words and document boundaries can never be part of a match. Each gets a
    unique negative sentinel, which terminates any suffix comparison that reaches it.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, offsets = split_words(texts, ALPHANUMERIC_WORD)
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        self.symbols = np.insert(word_ids, offsets[1:], -1)
        sentinel_idx = np.flatnonzero(self.symbols < 0)
        self.symbols[sentinel_idx] = np.arange(-len(sentinel_idx), 0)
        self.bounds = offsets + np.arange(len(offsets))
        self.order = suffix_array(self.symbols)

    def matches(self, query: np.ndarray, suffixes: np.ndarray) -> Iterator[_Matches]:
        """Narrow each query suffix's match range one word at a time until it is empty.

        ``suffixes`` is sorted, so those with a common prefix are adjacent and share one search.
        """
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        for length in count():
            if not len(suffixes):
                return
            targets = query[suffixes + length]
            run_offsets = get_run_offsets(changes(low) | changes(targets))
            run_starts = run_offsets[:-1]
            start = self._first_at_least(
                targets[run_starts], length, low[run_starts], high[run_starts]
            )
            stop = self._first_at_least(
                targets[run_starts] + 1, length, start, high[run_starts]
            )
            start, stop = (
                np.repeat(bound, np.diff(run_offsets)) for bound in (start, stop)
            )
            yield _Matches(length, suffixes, low, high, stop - start < high - low)
            suffixes, low, high = (
                values[start < stop] for values in (suffixes, start, stop)
            )

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[below]] = mid[below] + 1
            high[active[~below]] = mid[~below]
        return low

    def per_document(
        self, start: np.ndarray, end: np.ndarray, item_ids: pa.Array
    ) -> pa.Array:
        """Group shard spans into one list per document, with document-relative word offsets."""
        sort_idx = np.argsort(start, kind="stable")
        offsets = np.searchsorted(start[sort_idx], self.bounds)
        doc_starts = self.bounds[offsets_to_row_indices(offsets)]
        start, end = (
            (pos[sort_idx] - doc_starts).astype(np.int32) for pos in (start, end)
        )
        return to_lists(
            to_struct_array(start=start, end=end, item_id=item_ids.take(sort_idx)),
            offsets,
        )


class _TestSet:
    """Benchmark items encoded as one sequence of word IDs, with a sentinel after each item."""

    def __init__(self, items: pa.Table, window_size: int):
        words, offsets = split_words(items["text"], ALPHANUMERIC_WORD)
        encoded = words.dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self._vocabulary = encoded.dictionary
        self._symbols = np.insert(
            encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary)
        )
        self._suffixes = suffix_array(self._symbols)
        self._item = offsets_to_row_indices(offsets + np.arange(len(offsets)))
        self._window = np.clip(np.diff(offsets), 1, window_size)

    def search(self, texts: pa.Array) -> pa.Array:
        shards = (
            _SuffixArrayShard(texts[rows], self._vocabulary)
            for rows in iter_batch_slices(texts, SHARD_BYTES)
        )
        return pa.concat_arrays(
            [pa.array([], _SEARCH_RESULT_TYPE), *map(self._search_shard, shards)]
        )

    def _search_shard(self, shard: _SuffixArrayShard) -> pa.Array:
        size = len(shard.order)
        hit_keys = [np.empty(0, np.int64)]
        longest = np.zeros(size, np.int64)
        longest_item = np.zeros(size, np.int64)
        for matches in shard.matches(self._symbols, self._suffixes):
            item = self._item[matches.suffix]
            # Equal suffixes share a range, so deduplicate to expand each range only once.
            hit_idx = np.flatnonzero(matches.length == self._window[item])
            hit_idx = hit_idx[
                np.unique((item * size + matches.low)[hit_idx], return_index=True)[1]
            ]
            ended_idx = np.flatnonzero(
                (matches.length >= self._window[item]) & matches.ends_somewhere
            )
            ended_idx = ended_idx[np.argsort(matches.suffix[ended_idx])]
            ended_idx = ended_idx[
                np.unique(matches.low[ended_idx], return_index=True)[1]
            ]
            counts = matches.high - matches.low
            pos = shard.order[concat_ranges(matches.low[hit_idx], counts[hit_idx])]
            hit_keys.append(np.repeat(item[hit_idx], counts[hit_idx]) * size + pos)
            pos = shard.order[concat_ranges(matches.low[ended_idx], counts[ended_idx])]
            longest[pos], longest_item[pos] = matches.length, np.repeat(
                item[ended_idx], counts[ended_idx]
            )

        item, pos = np.divmod(np.sort(np.concatenate(hit_keys)), size)
        run_offsets = get_run_offsets(
            changes(item) | (np.diff(pos, prepend=0) > self._window[item])
        )
        item = item[run_offsets[:-1]]
        first = pos[run_offsets[:-1]]
        last = pos[run_offsets[1:] - 1]
        # Skip matches that are just a suffix of the match at the previous position.
        pos = np.flatnonzero((longest > 0) & (longest >= np.roll(longest, 1)))
        return to_struct_array(
            n_words=np.diff(shard.bounds) - 1,
            hits=shard.per_document(
                first, last + self._window[item], self._item_ids.take(item)
            ),
            quotes=shard.per_document(
                pos, pos + longest[pos], self._item_ids.take(longest_item[pos])
            ),
        )
