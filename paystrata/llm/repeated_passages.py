"""Exact substring deduplication across documents, using blockwise suffix sorting.

A single task cannot sort every suffix in the corpus, but only suffixes that start with the same
window need to be co-located. Documents are partitioned into chunks of bounded size, and then:

1. Each chunk emits the anchors of its windows (see ``fragments``), which are counted across the
   corpus. A window with a unique anchor is itself unique.
2. The remaining windows are shuffled, as fragments, into blocks keyed by anchor. Fragments are
   deduplicated on both sides of the shuffle, and windows with a hot anchor are partitioned by
   content to avoid skew.
3. Each block sorts its suffixes with a difference cover, one bucket at a time. Suffixes with the
   same window become adjacent, and those outside the earliest document are reported as duplicates.
4. Each chunk removes the duplicate windows from its documents.

Hashes are used only for routing. Duplicates are identified by comparing the actual bytes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    get_run_offsets,
    to_binary,
    to_lists,
    to_struct_array,
)
from paystrata.llm.corpus import select_id_and_text
from paystrata.llm.fragments import (
    find_anchored_runs,
    extract_substrings,
    min_per_group,
    merge_ranges,
    explode_windows,
    split_duplicates,
    word_offsets,
)
from paystrata.llm.suffixes import WORD_BYTES, CoverSorter
from paystrata.llm.workers import (
    Batches,
    apply_per_cogroup,
    apply_per_group,
    apply_per_group_in_batches,
)
from paystrata.sources.scratch import materialize

MIN_BYTES = 50

_ROW_OVERHEAD_BYTES = 16
_COPIES_PER_BATCH = 4096
_UNIQUE, _SHARED, _HOT = range(3)

_ANCHORS_SCHEMA = "block int, chunk int, anchors array<int>, uses array<int>"
_ANCHOR_KINDS_SCHEMA = "block int, chunk int, kinds binary"
_FRAGMENTS_SCHEMA = """block int, chunk int, owner array<long>, place array<int>, windows array<byte>,
    text binary, settled array<struct<start: int, end: int>>"""
_REPEATS_SCHEMA = "chunk int, spans array<struct<start: int, end: int>>"
_RESULT_SCHEMA = """doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary,
    copies long"""


@dataclass(frozen=True)
class TaskSizeLimits:
    """Size limits that bound per-task memory without affecting results.

    A block receives the fragments for ``block_bytes`` of the corpus, which take four times that
    size if all of it is duplicated. An anchor is hot if it occurs in at least ``hot_uses`` runs
    of windows.
    """

    chunk_bytes: int = 6 * 2**20
    block_bytes: int = 3 * 2**20
    bucket_suffixes: int = 2**16
    hot_uses: int = 8192


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    limits: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs in a document with a smaller id. Substrings are matched against the original input and
    never cross documents. A removal can split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Each task needs memory of a few tens
    of times the longest text. Other columns are ignored, and empty input yields an empty result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = select_id_and_text(docs)
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("longest")
    )
    total_bytes, max_extra_bytes = sizes_by_id.agg(
        F.sum("total"), F.max(F.col("total") - F.col("longest"))
    ).first()
    if (max_extra_bytes or 0) <= limits.chunk_bytes:
        single_copy_texts = texts.withColumn("copies", F.lit(1).cast("long"))
        return _deduplicate_passages(
            single_copy_texts, total_bytes or 1, min_bytes, limits
        ).drop("copies")
    # Duplicate rows hash to the same chunk and would overflow it, so collapse them and keep a count.
    distinct_texts = materialize(
        texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    )
    return _explode_copies(
        _deduplicate_passages(distinct_texts, total_bytes, min_bytes, limits)
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, distributing large counts across tasks."""
    batch_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_BATCH))
    batches = rows.withColumn("first", F.explode(batch_starts)).repartition(
        "doc_id", "first"
    )
    batch_size = F.least(
        F.col("copies") - F.col("first"), F.lit(_COPIES_PER_BATCH)
    ).cast("int")
    exploded = batches.withColumn(
        "first", F.explode(F.array_repeat("first", batch_size))
    )
    return exploded.drop("first", "copies")


def _deduplicate_passages(
    texts: DataFrame, total_bytes: int, min_bytes: int, limits: TaskSizeLimits
) -> DataFrame:
    steps = _DeduplicationSteps(
        min_bytes, math.ceil(total_bytes / limits.block_bytes), limits
    )
    chunk_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(total_bytes / limits.chunk_bytes))
    )
    # All three uses of the chunks share the same plan, so the documents are shuffled only once.
    chunks = texts.withColumn("chunk", chunk_id.cast("int"))
    anchors = apply_per_group(chunks, "chunk", steps.list_anchors, _ANCHORS_SCHEMA)
    anchor_kinds = apply_per_group(
        anchors, "block", steps.count_anchors, _ANCHOR_KINDS_SCHEMA
    )
    fragments = apply_per_cogroup(
        chunks, anchor_kinds, "chunk", steps.send, _FRAGMENTS_SCHEMA
    )
    duplicates = apply_per_group_in_batches(
        fragments, "block", steps.sort_block, _REPEATS_SCHEMA
    )
    return apply_per_cogroup(chunks, duplicates, "chunk", steps.cut, _RESULT_SCHEMA)


def _sort_chunk(docs: pa.Table) -> pa.Table:
    """Sort a chunk deterministically, so byte offsets agree across steps and task retries."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


@dataclass(frozen=True)
class _DeduplicationSteps:
    width: int
    blocks: int
    sizes: TaskSizeLimits

    def _address(self, anchors: np.ndarray) -> np.ndarray:
        """Encode each anchor as a block id (high 32 bits) and a key within it (low 32 bits)."""
        return ((anchors >> 32) * self.blocks & 0xFFFFFFFF00000000) | (
            anchors & 0xFFFFFFFF
        )

    def _spans(
        self, positions: np.ndarray, n_windows: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return merge_ranges(positions, positions + n_windows + self.width - 1)

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Return the chunk's sorted distinct anchors and their counts, one row per block."""
        runs = find_anchored_runs(*from_binary(_sort_chunk(docs)["text"]), self.width)
        addresses = np.sort(self._address(runs.anchor))
        address_offsets = get_run_offsets(changes(addresses))
        distinct_addresses = addresses[address_offsets[:-1]]
        block_ids = (distinct_addresses >> 32).astype(np.int32)
        block_offsets = get_run_offsets(changes(block_ids))
        return pa.table(
            {
                "block": block_ids[block_offsets[:-1]],
                "chunk": pa.repeat(docs["chunk"][0], len(block_offsets) - 1),
                "anchors": to_lists(distinct_addresses.astype(np.int32), block_offsets),
                "uses": to_lists(
                    np.diff(address_offsets).astype(np.int32), block_offsets
                ),
            }
        )

    def count_anchors(self, anchor_lists: pa.Table) -> pa.Table:
        """Classify each listed anchor as unique, shared or hot by its corpus-wide count."""
        group_ids = np.unique(
            _flatten_to_numpy(anchor_lists["anchors"]), return_inverse=True
        )[1]
        counts = np.bincount(group_ids, _flatten_to_numpy(anchor_lists["uses"]))
        kinds = np.select(
            [counts == 1, counts < self.sizes.hot_uses], [_UNIQUE, _SHARED], _HOT
        )
        list_offsets = lengths_to_offsets(
            pc.list_value_length(anchor_lists["anchors"]).to_numpy()
        )
        encoded_kinds = to_binary(kinds.astype(np.uint8)[group_ids], list_offsets)
        return anchor_lists.select(["block", "chunk"]).append_column(
            "kinds", encoded_kinds
        )

    def send(self, docs: pa.Table, anchor_kinds: pa.Table) -> pa.Table:
        """Return the chunk's candidate duplicate fragments, one row per block."""
        docs = _sort_chunk(docs)
        text, doc_offsets = from_binary(docs["text"])
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        runs = find_anchored_runs(text, doc_offsets, self.width)
        anchor_indices = np.unique(self._address(runs.anchor), return_inverse=True)[1]
        kinds = from_binary(anchor_kinds.sort_by("block")["kinds"])[0][anchor_indices]

        def build_fragments(kind: int) -> pa.Table:
            columns = {
                name: values[kinds == kind] for name, values in runs._asdict().items()
            }
            positions = columns["place"]
            lengths = columns["windows"].astype(np.int32) + self.width - 1
            owner_ids = doc_ids[
                np.searchsorted(doc_offsets, positions, side="right") - 1
            ]
            return pa.table(
                {
                    **columns,
                    "owner": owner_ids,
                    "text": extract_substrings(text, positions, lengths),
                }
            )

        shared, shared_duplicates = split_duplicates(build_fragments(_SHARED))
        hot, hot_duplicates = split_duplicates(build_fragments(_HOT))
        hot_windows, window_duplicates = split_duplicates(
            explode_windows(hot, self.width)
        )
        duplicates = pa.concat_tables(
            [shared_duplicates, hot_duplicates, window_duplicates]
        )
        return self._pack(
            docs["chunk"][0], pa.concat_tables([shared, hot_windows]), duplicates
        )

    def _pack(
        self, chunk_id: pa.Scalar, fragments: pa.Table, duplicates: pa.Table
    ) -> pa.Table:
        """Serialize fragments into one row per block, spreading known duplicate spans evenly."""
        block_ids = (self._address(fragments["anchor"].to_numpy()) >> 32).astype(
            np.int32
        )
        sort_indices = np.argsort(block_ids, kind="stable")
        block_ids, fragments = block_ids[sort_indices], fragments.take(sort_indices)
        block_offsets = get_run_offsets(changes(block_ids))
        text, text_offsets = from_binary(fragments["text"])
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(text[start:stop])
            for start, stop in pairwise(text_offsets[block_offsets])
        ]
        starts, ends = self._spans(
            duplicates["place"].to_numpy(), duplicates["windows"].to_numpy()
        )
        span_offsets = np.linspace(0, len(starts), len(block_offsets), dtype=np.int64)
        list_columns = ("owner", "place", "windows")
        return pa.table(
            {
                "block": block_ids[block_offsets[:-1]],
                "chunk": pa.repeat(chunk_id, len(block_offsets) - 1),
                **{
                    name: to_lists(fragments[name].to_numpy(), block_offsets)
                    for name in list_columns
                },
                "text": pa.array(compressed, pa.binary()),
                "settled": to_lists(
                    to_struct_array(start=starts, end=ends), span_offsets
                ),
            }
        )

    def _unpack(self, rows: pa.RecordBatch) -> pa.Table:
        """Deserialize fragments, storing the chunk id in the high 32 bits of each ``place``."""
        chunk_ids = np.repeat(
            rows["chunk"].to_numpy(), pc.list_value_length(rows["place"]).to_numpy()
        )
        n_windows = _flatten_to_numpy(rows["windows"]).astype(np.int32)
        text = b"".join(
            map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
        )
        text_offsets = lengths_to_offsets(n_windows + self.width - 1)
        return pa.table(
            {
                "place": chunk_ids.astype(np.int64) << 32
                | _flatten_to_numpy(rows["place"]),
                "windows": n_windows,
                "owner": _flatten_to_numpy(rows["owner"]),
                "text": to_binary(np.frombuffer(text, np.uint8), text_offsets),
            }
        )

    def sort_block(self, batches: Batches) -> Batches:
        """Yield, per chunk, the spans of this block's windows that occur in an earlier document."""
        buffered = []
        for batch in batches:
            # Deduplicate incrementally, so a fragment shared by many chunks cannot overflow the block.
            originals, duplicates = split_duplicates(
                pa.concat_tables([*buffered, self._unpack(batch)])
            )
            buffered = [originals]
            yield batch.select(["chunk", "settled"]).rename_columns(["chunk", "spans"])
            yield self._report(
                duplicates["place"].to_numpy(), duplicates["windows"].to_numpy()
            )
        yield self._report(self._later_windows(*buffered), 1)

    def _later_windows(self, fragments: pa.Table) -> np.ndarray:
        text, text_offsets = from_binary(fragments["text"])
        positions, n_windows, owner_ids = (
            fragments[name].to_numpy() for name in ("place", "windows", "owner")
        )
        byte_to_fragment = np.repeat(
            np.arange(len(positions), dtype=np.int32), np.diff(text_offsets)
        )
        sorter = CoverSorter(text)
        starts = concat_ranges(text_offsets[:-1], n_windows)
        duplicate_positions = []
        for suffixes in sorter.sorted_buckets(starts, self.sizes.bucket_suffixes):
            is_new_window = np.zeros(len(suffixes), bool)
            for offset in word_offsets(self.width):
                is_new_window |= changes(sorter.word_at(suffixes + offset))
            fragment_ids = byte_to_fragment[suffixes]
            is_later = owner_ids[fragment_ids] > min_per_group(
                owner_ids[fragment_ids], np.cumsum(is_new_window) - 1
            )
            duplicate_positions.append(
                (positions[fragment_ids] + suffixes - text_offsets[fragment_ids])[
                    is_later
                ]
            )
        return np.concatenate(duplicate_positions)

    def _report(
        self, positions: np.ndarray, n_windows: np.ndarray | int
    ) -> pa.RecordBatch:
        starts, ends = self._spans(positions, n_windows)
        chunk_ids = (starts >> 32).astype(np.int32)
        chunk_offsets = get_run_offsets(changes(chunk_ids))
        spans = to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        return pa.record_batch(
            {
                "chunk": chunk_ids[chunk_offsets[:-1]],
                "spans": to_lists(spans, chunk_offsets),
            }
        )

    def cut(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the duplicate spans from the chunk's documents."""
        docs = _sort_chunk(docs)
        text, doc_offsets = from_binary(docs["text"])
        span_fields = pc.list_flatten(duplicates["spans"]).flatten()
        endpoints = np.column_stack(
            merge_ranges(*(field.to_numpy() for field in span_fields))
        ).ravel()
        # Merge adjacent spans unless they meet at a document boundary.
        is_unique = changes(endpoints) & np.roll(changes(endpoints), -1)
        endpoints = endpoints[is_unique | np.isin(endpoints, doc_offsets)].astype(
            np.int64
        )
        starts, ends = endpoints[::2], endpoints[1::2]
        segment_lengths = np.diff(endpoints, prepend=0, append=len(text))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(starts, doc_offsets)
        doc_starts = doc_offsets[offsets_to_row_indices(span_offsets)]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(doc_offsets),
                "removed": to_lists(
                    to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
                    span_offsets,
                ),
                "kept": to_binary(
                    text[keep_mask],
                    doc_offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "copies": docs["copies"],
            }
        )
