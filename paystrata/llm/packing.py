"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Tokens are materialized once and need no further shuffle. Each task indexes its pieces within each
length, a window over the per-task counts makes these indices globally unique, and the packing plan
maps the n-th piece of a given length to a sequence and offset. This avoids skew, even when a
third of all documents have the same length.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    to_binary,
    to_struct_array,
)
from paystrata.llm.corpus import select_id_and_text
from paystrata.llm.expressions import typed_literal
from paystrata.llm.pack_plan import Plan, plan_packing
from paystrata.llm.tokenization import CHUNK_BYTES, Encoding
from paystrata.llm.workers import Batches, make_arrow_udf, ship_package
from paystrata.operators.skew import join_lookup
from paystrata.sources.scratch import materialize

CAPACITY = 2048

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, turn long"
)
_PLACEMENT_TYPE = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``doc_id`` and ``piece``, with its ``length``, ``ids`` and ``sequence_id``.

    Each document is encoded as its token ids plus the end token, so null or empty text yields a
    piece of length 1. Documents longer than ``capacity`` are split into full pieces and a
    remainder. ``start`` is the piece's token offset in its document, and ``offset`` is its token
    offset in its sequence, which has no gaps. ``ids`` holds little-endian uint32 values, and
    ``ids_crc32`` is their checksum.

    All rows are packed, including duplicates and rows with a null id. Pieces of equal length are
    interchangeable, so their placement depends on input order. Other columns are ignored, and
    empty input yields an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = select_id_and_text(docs).mapInArrow(
        partial(_split_into_pieces, encoding, capacity), _PIECES_SCHEMA
    )
    pieces = pieces.withColumns(
        {"ids_crc32": F.crc32("ids"), "task": F.spark_partition_id()}
    )
    pieces = materialize(pieces, compression="zstd")

    task_counts = pieces.groupBy("length", "task").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    locate_udf = make_arrow_udf(
        spark, _SlotIndex(plan_packing(histogram, capacity)).locate, _PLACEMENT_TYPE
    )

    n_shorter = typed_literal(lengths_to_offsets(histogram).tolist(), "array<long>")[
        F.col("length")
    ]
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_offsets = task_counts.select(
        "length", "task", (n_shorter + running_count - F.col("count")).alias("first")
    )
    indexed = join_lookup(pieces, task_offsets, ["length", "task"])
    placed = indexed.withColumn("place", locate_udf(F.col("first") + F.col("turn")))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*", "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, plus ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _split_into_pieces(encoding: Encoding, capacity: int, batches: Batches) -> Batches:
    """Tokenize and split a partition's documents; ``turn`` indexes its pieces within each length."""
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], CHUNK_BYTES):
            token_ids, doc_offsets = encoding.encode(batch["text"][row_slice])
            pieces_per_doc = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(pieces_per_doc)), pieces_per_doc)
            piece_indices = concat_ranges(0, pieces_per_doc)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            lengths = np.diff(piece_offsets)
            length_counts = np.bincount(lengths, minlength=len(running_counts))
            local_ranks = np.empty_like(lengths)
            local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, length_counts
            )
            running_counts += length_counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary(token_ids, piece_offsets),
                    "turn": local_ranks,
                }
            )


class _SlotIndex:
    """A plan's slots sorted by piece length. A slot is one offset in a run of same-pattern sequences."""

    def __init__(self, plan: Plan):
        first_sequence_ids = accumulate(plan.values(), initial=0)
        slots = sorted(
            (length, sequence_id, offset, count)
            for (pattern, count), sequence_id in zip(plan.items(), first_sequence_ids)
            for length, offset in zip(pattern, accumulate(pattern, initial=0))
        )
        _, self._sequences, self._offsets, counts = (
            np.array(slots, np.int64).reshape(-1, 4).T
        )
        self._bounds = lengths_to_offsets(counts)

    def locate(self, ranks: pa.Array) -> pa.Array:
        """Map each piece's global rank, ordered by length, to its sequence id and offset."""
        ranks = ranks.to_numpy()
        slot_indices = np.searchsorted(self._bounds, ranks, side="right") - 1
        sequence_ids = (
            self._sequences[slot_indices] + ranks - self._bounds[slot_indices]
        )
        return to_struct_array(
            sequence_id=sequence_ids, offset=self._offsets[slot_indices]
        )
