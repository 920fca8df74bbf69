"""Read and write a corpus as compact binary files of token ids.

Each id is replaced by its frequency rank in the corpus, so the most common tokens take one byte
in the ``varbyte`` encoding. All values are little-endian. An output folder contains:

``vocabulary.bin``
    The token id for each rank, as 32-bit integers.
``shard-*.svb``
    A header, each document's id and token count, all control bytes, then all data bytes.
    Documents are padded with rank 0 to whole control bytes so they can be decoded independently.
``manifest``
    A Parquet table of the shards. It is committed last, and unlisted shards are ignored.
"""

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import varbyte
from paystrata.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    iter_batch_slices,
    concat_ranges,
    to_binary,
)
from paystrata.llm.corpus import select_id_and_text
from paystrata.llm.tokenization import CHUNK_BYTES, TOKEN_ID_DTYPE, Encoding
from paystrata.llm.workers import Batches, ship_package
from paystrata.operators.ordered import OrderSpec, ordered_scan, rows_before
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.scratch import materialize, scratch_scope

TOKENS_PER_SHARD = 4 * 2**20

_MAGIC = b"TOKRANK1"
# Magic bytes, document count, and the CRC-32 of the shard body.
_HEADER = struct.Struct("<8sQI")
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_VOCABULARY_FILE = "vocabulary.bin"
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents long, n_tokens long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Write each row's token ids and the end-of-document id, in ascending ``doc_id`` order.

    A null or empty text produces only the end-of-document id. Documents are never split across
    shards, and duplicate rows are kept. Null ids sort last, and ties are broken by a hash of the
    tokens. Among equally frequent tokens, the lower id ranks first. Other columns are ignored,
    and empty input produces an empty manifest. ``folder`` must not already contain data.
    """
    spark = docs.sparkSession
    target = StoragePath(spark, folder)
    if target.holds_data():
        raise FileExistsError(folder)
    ship_package(spark)
    id_count = encoding.id_count()
    id_dtype = np.min_scalar_type(id_count - 1)
    tokens = select_id_and_text(docs).mapInArrow(
        partial(_tokenize, encoding, id_dtype), "doc_id long, ids binary"
    )
    tokens = materialize(tokens, compression="zstd")

    counts = np.zeros(id_count, np.int64)
    partition_counts = tokens.mapInArrow(
        partial(_tally, id_dtype, id_count), "id long, uses long"
    )
    for token_id, count in partition_counts.groupBy("id").sum("uses").collect():
        counts[token_id] = count
    rank_to_id = np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)
    StoragePath(spark, f"{folder}/{_VOCABULARY_FILE}").write_bytes(rank_to_id.tobytes())

    encoded = tokens.mapInArrow(
        partial(
            _encode_batches, id_dtype, np.argsort(rank_to_id).astype(TOKEN_ID_DTYPE)
        ),
        _ENCODED_SCHEMA,
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("control", "data")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(counts.sum()) // (2 * TOKENS_PER_SHARD),
    )
    sorted_docs = encoded.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = sorted_docs.mapInArrow(
        partial(_write_shards, target.uri(), tokens_per_shard), _MANIFEST_SCHEMA
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian
    unsigned 32-bit integers. A corrupt shard raises an error.
    """
    ship_package(spark)
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    order = OrderSpec(["corpus"], "part", ["number"])
    start = rows_before(F.col("n_tokens"))
    shards_with_offsets = ordered_scan(
        shards.withColumn("corpus", F.lit(0)), order, start=start
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, shards.count() // 8)
    return shards_with_offsets.repartition(num_partitions, "file").mapInArrow(
        partial(_read_shards, StoragePath(spark, folder).uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def parse_shard(
    content: bytes, rank_to_id: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Parse a shard into document ids, token ids and token offsets. Does not require Spark."""
    magic, doc_count, checksum = _HEADER.unpack_from(content)
    body = np.frombuffer(content, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("not a token shard, or a damaged one")
    entries = np.frombuffer(body, _INDEX_ENTRY_DTYPE, doc_count)
    lengths = entries["n_tokens"].astype(np.int64)
    padding = -lengths % varbyte.GROUP_SIZE
    padded_offsets = lengths_to_offsets(lengths + padding)
    control, data = np.split(
        body[entries.nbytes :], [padded_offsets[-1] // varbyte.GROUP_SIZE]
    )
    ranks = np.delete(
        varbyte.decode(control, data),
        concat_ranges(padded_offsets[1:] - padding, padding),
    )
    doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
    return doc_ids, rank_to_id[ranks], lengths_to_offsets(lengths)


def _serialize_shard(documents: pa.Table) -> bytes:
    entries = np.empty(documents.num_rows, _INDEX_ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0)
    entries["has_id"] = documents["doc_id"].is_valid()
    entries["n_tokens"] = documents["n_tokens"]
    streams = [
        from_binary(documents[name])[0].tobytes() for name in ("control", "data")
    ]
    body = b"".join([entries.tobytes(), *streams])
    return _HEADER.pack(_MAGIC, len(entries), zlib.crc32(body)) + body


def _tokenize(encoding: Encoding, id_dtype: np.dtype, batches: Batches) -> Batches:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], CHUNK_BYTES):
            ids, offsets = encoding.encode(batch["text"][rows])
            packed = to_binary(ids.astype(id_dtype), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": packed})


def _tally(id_dtype: np.dtype, id_count: int, batches: Batches) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        for rows in iter_batch_slices(batch["ids"], CHUNK_BYTES):
            counts += np.bincount(
                from_binary(batch["ids"][rows], id_dtype)[0], minlength=id_count
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _encode_batches(
    id_dtype: np.dtype, id_to_rank: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in iter_batch_slices(batch["ids"], CHUNK_BYTES):
            ids, offsets = from_binary(batch["ids"][rows], id_dtype)
            lengths = np.diff(offsets)
            padding = -lengths % varbyte.GROUP_SIZE
            ranks = np.insert(id_to_rank[ids], np.repeat(offsets[1:], padding), 0)
            control, data = varbyte.encode(ranks)
            group_offsets = lengths_to_offsets(lengths + padding) // varbyte.GROUP_SIZE
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": lengths,
                    "control": to_binary(control, group_offsets),
                    "data": to_binary(
                        data,
                        lengths_to_offsets(varbyte.DATA_BYTES[control])[group_offsets],
                    ),
                }
            )


def _group_into_shards(batches: Batches, tokens_per_shard: int) -> Iterator[pa.Table]:
    """Yield one table per shard, ending each at the document that reaches ``tokens_per_shard``."""
    buffered, remaining = [], tokens_per_shard
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, batch.num_rows
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], tokens_per_shard
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shards(folder: str, tokens_per_shard: int, batches: Batches) -> Batches:
    """Write shards atomically under content-hashed names, so task retries are idempotent."""
    fs, path = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    for shard_index, documents in enumerate(
        _group_into_shards(batches, tokens_per_shard)
    ):
        content = _serialize_shard(documents)
        name = f"shard-{partition_id:07}-{shard_index:05}-{hashlib.sha256(content).hexdigest()[:12]}.svb"
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {
                "part": np.int32([partition_id]),
                "number": np.int32([shard_index]),
                "file": [name],
                "n_documents": [documents.num_rows],
                "n_tokens": [documents["n_tokens"].to_numpy().sum()],
            }
        )


def _read_shards(folder: str, batches: Batches) -> Batches:
    fs, path = _resolve_file_system(folder)

    def read_file(name: str) -> bytes:
        with fs.open_input_file(f"{path}/{name}") as stream:
            return stream.read()

    rank_to_id = np.frombuffer(read_file(_VOCABULARY_FILE), TOKEN_ID_DTYPE)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        doc_ids, ids, offsets = parse_shard(read_file(shard["file"]), rank_to_id)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets),
            }
        )
