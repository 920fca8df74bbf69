"""Prune near-duplicate candidates in large groups of similar texts without pairwise comparison.

Pages generated from one template are too similar for a sketch to distinguish, and comparing all
pairs takes quadratic time. However, a shingle unique to one text in the group cannot appear in
any intersection. A text with ``shared`` non-unique shingles out of ``size`` can only reach
similarity ``t`` with a text of ``n`` shingles if ``shared >= t * (size + n - shared)``.
This bounds the size of its matches, and a single grouped count gives the bound for every text.

A page with a near-duplicate has no unique shingles, so this bound does not prune it. Such groups
are split into subgroups by prefix filtering (Xiao, Wang, Lin and Yu, 2008): matching texts share
one of their rarest shingles, and template shingles are the most frequent.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm.arrays import iter_batch_slices
from paystrata.llm.sketches import CHUNK_BYTES, Similarity
from paystrata.llm.workers import Batches, ship_package, working_memory
from paystrata.operators.graphs import connected_components
from paystrata.operators.skew import find_hot_keys, join_lookup, salted_join
from paystrata.sources.scratch import materialize, materialize_with_count

_POSTINGS_SCHEMA = "shingle long, node long"


def find_candidate_nodes(
    members: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each ``node`` with every ``partner`` group that could contain a match for it.

    ``members`` holds nodes with their group ID (``clan``), ``n_shingles`` and ``text``. ``pairs``
    lists each ``clan`` and ``partner`` in both directions. The filter has no false negatives.
    """
    nodes = join_lookup(members, pairs.select("clan").distinct(), ["clan"], "left_semi")
    node_stats = nodes.select("node", "clan", "n_shingles")
    node_stats = node_stats.join(
        _count_exclusive_shingles(nodes, similarity), "node", "left"
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    shared = size - F.coalesce("n_private", F.lit(0))
    max_match_size = F.floor((100 + percent) * shared / percent) - size
    eligible = materialize(
        node_stats.filter(100 * shared >= percent * size).withColumn(
            "reach", max_match_size
        )
    )

    group_bounds = eligible.groupBy(F.col("clan").alias("partner")).agg(
        F.min(size).alias("least_size"), F.max("reach").alias("longest_reach")
    )
    size_filter = (F.col("reach") >= F.col("least_size")) & (
        size <= F.col("longest_reach")
    )
    candidates = join_lookup(eligible, pairs.join(group_bounds, "partner"), ["clan"])
    return candidates.filter(size_filter).select("node", "partner")


def assign_subgroups(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each candidate ``node`` a subgroup (``circle``) so that no match spans subgroups.

    ``nodes`` must include ``n_shingles`` and ``text``. With each text's shingles ranked by
    descending frequency, the rarest one shared by two matching texts has a rank of at least their
    overlap. The threshold bounds that overlap for both texts, more tightly for the smaller one.
    Each node gets at most one edge per qualifying shingle, so the cost is linear in the input size.
    """
    ship_package(nodes.sparkSession)
    texts = nodes.select("node", "text")
    postings, n_postings = materialize_with_count(
        texts.mapInArrow(partial(_emit_postings, similarity), _POSTINGS_SCHEMA)
    )
    hot_keys = find_hot_keys(postings, ["shingle"], n_postings)
    doc_freqs = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    shared = salted_join(postings, doc_freqs, ["shingle"], hot=hot_keys)
    shared = shared.join(nodes.select("node", "n_shingles"), "node")

    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = shared.withColumn(
        "rank", F.row_number().over(frequency_window).cast("long")
    )
    rank = F.col("rank")
    size = F.col("n_shingles")
    percent = similarity.percent
    in_index_prefix = ((100 + percent) * rank >= 2 * percent * size).alias("as_smaller")
    prefixes = ranked.filter(100 * rank >= percent * size).select(
        "node", "shingle", in_index_prefix
    )
    prefixes = materialize(prefixes)
    min_nodes = (
        prefixes.filter("as_smaller")
        .groupBy("shingle")
        .agg(F.min("node").alias("head"))
    )
    edges = salted_join(prefixes, min_nodes, ["shingle"], hot=hot_keys).select(
        "node", "head"
    )
    return connected_components(edges.toDF("a", "b")).toDF("node", "circle")


def _count_exclusive_shingles(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Count the shingles unique to each ``node`` as ``n_private``, omitting nodes with none."""
    ship_package(nodes.sparkSession)
    texts = nodes.select("node", "text")
    chunk_shingles = texts.mapInArrow(
        partial(_emit_distinct_shingles, similarity), _POSTINGS_SCHEMA
    )
    shingle_stats = chunk_shingles.groupBy("shingle").agg(
        F.count("*").alias("portions"), F.max("node").alias("node")
    )
    exclusive = shingle_stats.filter((F.col("portions") == 1) & F.isnotnull("node"))
    return exclusive.groupBy("node").agg(F.count("*").alias("n_private"))


def _emit_postings(similarity: Similarity, batches: Batches) -> Batches:
    """Yield one batch of distinct (``shingle``, ``node``) postings per chunk of texts."""
    for batch in batches:
        with working_memory(batch.get_total_buffer_size()):
            for chunk in iter_batch_slices(batch["text"], CHUNK_BYTES):
                shingle_sets = similarity.hashed_sets(batch["text"][chunk])
                nodes = np.repeat(
                    batch["node"][chunk].to_numpy(), [len(s) for s in shingle_sets]
                )
                yield pa.record_batch(
                    {"shingle": np.concatenate(shingle_sets), "node": nodes}
                )


def _emit_distinct_shingles(similarity: Similarity, batches: Batches) -> Batches:
    """Yield each chunk's distinct shingles; ``node`` is null for those shared within the chunk."""
    for postings in _emit_postings(similarity, batches):
        hashes, nodes = (column.to_numpy() for column in postings.columns)
        shingles, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        node = pa.array(nodes[first_idx], mask=counts > 1)
        yield pa.record_batch({"shingle": shingles, "node": node})
