"""Hot key detection and skew-aware joins."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column
from paystrata.sources.scratch import materialize, materialize_with_metrics

# Minimum number of rows a key needs before it is salted.
HOT_KEY_ROWS_SETTING = "spark.paystrata.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Maximum measured size, in bytes, of a DataFrame that may be broadcast.
BROADCAST_BYTES_SETTING = "spark.paystrata.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

_HASH_BYTES = 8
_BITMAP_WORD_BYTES = 16
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SPLITS_PER_TASK = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _can_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= _broadcast_bytes(spark)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys, each mapped to its fraction of the rows.

    These only affect the query plan, so an inaccurate estimate never changes the result.
    """

    shares: Mapping[int, float] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shares)

    def match(self, keys: Sequence[str]) -> Column:
        return F.xxhash64(*keys).isin(*self.shares)

    def pieces(self, keys: Sequence[str], tasks: int) -> Column:
        """Return each key's salt bucket count, sized so a bucket is a small fraction of a task."""
        hashes_by_buckets = defaultdict(list)
        for key_hash, share in self.shares.items():
            min_buckets = max(share * tasks * _SPLITS_PER_TASK, 1)
            hashes_by_buckets[2 ** math.ceil(math.log2(min_buckets))].append(key_hash)
        hash_col = F.xxhash64(*keys)
        cases = [
            F.when(hash_col.isin(hashes), n) for n, hashes in hashes_by_buckets.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], count: int | None = None
) -> HotKeys:
    """Estimate, from a sample, which keys would fill over half an average shuffle partition.

    This allows at most two hot keys per partition, regardless of data size. Pass an approximate
    row ``count`` to skip detection on small inputs and bound the sample size on large ones.
    """
    spark = rows.sparkSession
    min_rows = hot_key_rows(spark)
    if count is not None and count < min_rows:
        return HotKeys()
    max_keys = 2 * shuffle_partitions(spark)
    min_rows = max(min_rows, (count or 0) // max_keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = rows.select(F.xxhash64(*keys).alias("key")).sample(
        fraction=fraction, seed=0
    )
    # The rollup adds the total sample size under a null key.
    counts = sample.rollup("key").count().filter(F.col("count") >= min_rows * fraction)
    key_counts = dict(counts.orderBy(F.desc("count")).limit(max_keys + 1).collect())
    total = key_counts.pop(None, 0)
    return HotKeys(
        {key: n / total for key, n in key_counts.items() if n * max_keys >= total}
    )


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes rows evenly, including duplicates in different partitions.

    Unlike a random salt it is stable across task retries, so no row is lost or duplicated.
    """
    return F.xxhash64(F.spark_partition_id(), *map(column, rows.columns))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` across tasks.

    Only the ``lookup`` rows of hot keys are replicated, once per salt bucket that the key needs.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_buckets = hot.pieces(keys, shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn(
        "_salt", F.pmod(deterministic_salt(rows), num_buckets).cast("int")
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small lookup table to ``rows``, whose join keys may be heavily skewed.

    The lookup is measured first and broadcast if it fits. Otherwise a salted join is used.
    """
    lookup, _, can_broadcast = _materialize_lookup(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def join_preserving_locality(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Left join like ``join_lookup``, keeping rows colocated by ``partition_col``, such as a date.

    If the lookup is too large to broadcast, only rows that may match are shuffled and rebalanced.
    """
    lookup, count, can_broadcast = _materialize_lookup(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    hash_col = F.xxhash64(*keys)
    candidates, unmatched = split_by_hash(
        rows, hash_col, lookup.select(hash_col), count
    )
    joined = salted_join(candidates, lookup, keys, "left").hint(
        "rebalance", partition_col
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the materialized lookup, its row count, and whether it can be broadcast."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    lookup, metrics = materialize_with_metrics(lookup, size=size, count=F.count("*"))
    return (
        lookup,
        metrics["count"],
        _can_broadcast(lookup.sparkSession, metrics["size"] or 0),
    )


def split_by_hash(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches for ``hashes`` and non-matches.

    The roughly ``count`` hashes are packed into a bitmap that always fits the broadcast limit. As
    with a Bloom filter, false positives increase as it fills, but there are no false negatives.
    """
    num_words = max(
        min(count, _broadcast_bytes(rows.sparkSession) // _BITMAP_WORD_BYTES), 1
    )

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(num_words))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    lookup_hash = F.col("_hash")
    bitmap = hashes.toDF("_hash").groupBy(word_index(lookup_hash).alias("_word"))
    bitmap = materialize(bitmap.agg(F.bit_or(bit_mask(lookup_hash)).alias("_bits")))
    joined = rows.join(
        F.broadcast(bitmap), word_index(hash_col) == F.col("_word"), "left"
    )
    is_set = (F.col("_bits").bitwiseAND(bit_mask(hash_col)) != 0).eqNullSafe(True)
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )


def narrow_to(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Prefilter ``rows``, without a shuffle, by the key hashes of the ``count`` rows in ``lookup``.

    This prunes most of a large table ahead of an exact join. If there are too many keys to
    broadcast, ``rows`` is returned unchanged and the exact join does all the filtering.
    """
    if not _can_broadcast(rows.sparkSession, count * _HASH_BYTES):
        return rows
    hashes = lookup.select(F.xxhash64(*keys).alias("_wanted"))
    return rows.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )
