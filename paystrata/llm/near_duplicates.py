"""Group near-duplicates using bottom-k MinHash, verifying every edge on the full shingle sets.

1. Identical texts are deduplicated into one *node* with one sketch.
2. Matching nodes share most of their sketch values, so they also share some of their rarest ones.
   Only those enter the inverted index (prefix filtering), which keeps boilerplate out of it.
3. Nodes whose posting lists have the same minimum node form a *block* (column ``family``), and each
   is compared with the block's most typical member, its centre. Those that match form one
   *cluster* (column ``clan``), and the rest form another. This makes the work for a group of
   near-duplicates linear in its size rather than quadratic.
4. Clusters that co-occur in the posting lists are compared, and the unmatched nodes of a block are
   compared with each other. This finds every edge that could still merge two groups. For large
   clusters, nodes that ``crowds`` proves to have no such edge are pruned. If both sides are still
   large, they are split into *subgroups* (column ``circle``) with no edges between them.

Comparisons run in tiles, each a pair of size-bounded cells, where ``Similarity.links`` estimates
each pair's similarity from the sketch of its union and verifies likely matches. A tile returns a
spanning forest of its edges rather than all matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.corpus import to_document_struct, select_id_and_text
from paystrata.llm.crowds import assign_subgroups, find_candidate_nodes
from paystrata.llm.expressions import named_struct, text_or_empty
from paystrata.llm.sketches import SKETCH_TYPE, Similarity
from paystrata.llm.workers import make_arrow_udf, apply_per_group
from paystrata.operators.graphs import connected_components
from paystrata.operators.skew import find_hot_keys, join_lookup, narrow_to, salted_join
from paystrata.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CELL_BYTES = 2**20

# Each text counts as at least this many bytes of a cell, which also bounds the pairs per tile.
_MIN_TEXT_BYTES = 2048

# Each node indexes enough rare values that matching nodes share at least this many posting lists.
_MIN_COOCCURRENCES = 6

# Up to this many cells on the smaller side, comparing two clusters is cheaper than splitting them.
_MAX_UNSPLIT_CELLS = 8

# Subgroups are bucketed to about this many nodes, since one tile per pair would be mostly overhead.
_POOLED_NODES = 32

_ROW, _COLUMN, _BOTH = range(3)
_WHOLE_CLUSTER = -1
_CLUSTER_PAIR_KEY = ["clan", "partner"]
_SUBGROUP_KEY = [*_CLUSTER_PAIR_KEY, "circle"]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, ignoring ASCII case. A text with too few words forms a
    single shingle. ``component_id`` is the minimum id in the connected component, and the document
    with that id is kept. Null texts and texts without words never match.

    Matching is by text, not by id: duplicate rows each get a result, and different texts with the
    same id are evaluated separately. ``component_id`` is null only if the group has no non-null id.
    Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, similarity, cell_bytes).drop(
        "fingerprint", "chosen"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicates``.

    If several rows have the group's minimum id, ties are broken by the smallest text hash and then
    by the smallest hash of the whole row.
    """

    def build_row_key(fingerprint: Column) -> Column:
        doc_id = F.concat_ws("", F.col("doc_id").cast("long")).cast("binary")
        return F.concat(fingerprint, doc_id).alias("identity")

    grouped = _assign_duplicate_groups(docs, similarity, CELL_BYTES)
    key_counts = grouped.groupBy(build_row_key(F.col("fingerprint")), "chosen").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter(~F.col("chosen") | (F.col("count") > 1)).drop("count"),
        repeated=F.count_if("chosen"),
    )
    rows = docs.select(
        to_document_struct(docs.columns), build_row_key(_text_fingerprint())
    )
    rows = join_lookup(rows, duplicate_keys, ["identity"], "left")
    deduped = rows.filter(F.isnull("chosen")).select("document")
    if metrics["repeated"]:
        first = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
            "document"
        )
        deduped = deduped.union(
            rows.filter("chosen").groupBy("identity").agg(first).select("document")
        )
    return deduped.select("document.*")


def _text_fingerprint() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, cell_bytes: int
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("fingerprint", _text_fingerprint())
    sketch_udf = make_arrow_udf(docs.sparkSession, similarity.sketch, SKETCH_TYPE)
    sketches = texts.withColumn("sketch", sketch_udf("text"))
    sketches, n_docs = materialize_with_count(
        sketches.select("doc_id", "fingerprint", "sketch.*")
    )
    nodes = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles"
    )
    nodes = nodes.agg(
        F.min("doc_id").alias("doc_id"), F.first("retained").alias("retained")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates, n_candidates = materialize_with_count(
        _find_candidates(nodes, similarity, n_docs)
    )
    candidates = candidates.join(
        nodes.select("node", "fingerprint", "n_shingles"), "node"
    )
    candidate_texts = narrow_to(
        texts, candidates, ["fingerprint"], n_candidates
    ).select("fingerprint", "text")
    members = candidates.join(
        candidate_texts.dropDuplicates(["fingerprint"]), "fingerprint"
    )
    members = materialize(
        members.withColumn("bytes", F.octet_length("text")).drop("fingerprint")
    )
    groups = _TiledComparison(similarity, cell_bytes).groups(members)

    nodes = nodes.drop("retained", "n_shingles").join(groups, "node", "left")
    nodes = materialize(nodes.withColumn("group", F.coalesce("group", "node")))
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias(
        "first"
    )
    representatives = nodes.groupBy("group").agg(representative)
    hot_keys = find_hot_keys(nodes, ["group"], n_docs)
    labelled = salted_join(nodes, materialize(representatives), ["group"], hot=hot_keys)

    rows = sketches.drop("retained")
    hot_keys = find_hot_keys(rows, ["fingerprint"], n_docs)
    rows = salted_join(
        rows, labelled.select("fingerprint", "first"), ["fingerprint"], "left", hot_keys
    )
    is_ungrouped = F.isnull("first")
    component_id = F.when(is_ungrouped, F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    is_representative = is_kept & (
        is_ungrouped | (F.col("fingerprint") == F.col("first.fingerprint"))
    )
    result_cols = {
        "component_id": component_id,
        "kept": is_kept,
        "chosen": is_representative,
    }
    return rows.withColumns(result_cols).select(
        "doc_id", "n_shingles", *result_cols, "fingerprint"
    )


def _find_candidates(
    nodes: DataFrame, similarity: Similarity, n_docs: int
) -> DataFrame:
    """Return the nodes that share enough sketch values with other nodes to possibly match.

    Each row has the node's ``rare`` values, the posting list co-occurrences any match requires
    (``meetings``), its block (``family``) and a score of how common its values are (``typical``).
    """
    postings = nodes.select("node", F.size("retained"), F.explode("retained"))
    postings = postings.toDF("node", "size", "value")
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    value_stats = materialize(value_stats.filter(F.col("length") > 1))
    hot_keys = find_hot_keys(postings, ["value"], n_docs * similarity.sketch_size)
    shared_postings = salted_join(postings, value_stats, ["value"], hot=hot_keys)
    entries = F.sort_array(F.collect_list(F.struct("length", "value", "head"))).alias(
        "entries"
    )
    by_node = shared_postings.groupBy("node", "size").agg(
        entries, F.sum("length").alias("typical")
    )

    # If a sketch holds the full shingle set, any match shares at least the threshold fraction of it.
    guaranteed_overlap = F.ceil(F.col("size") * similarity.percent / 100)
    min_overlap = F.least(guaranteed_overlap, F.lit(similarity.least_overlap))
    min_cooccurrences = F.least(min_overlap, F.lit(_MIN_COOCCURRENCES))
    prefix = F.slice(
        "entries", 1, (F.size("entries") - min_overlap + min_cooccurrences).cast("int")
    )
    return by_node.filter(F.size("entries") >= min_overlap).select(
        "node",
        "typical",
        min_cooccurrences.alias("meetings"),
        prefix["value"].alias("rare"),
        F.array_min(prefix["head"]).alias("family"),
    )


class _TiledComparison:
    """Two-pass tiled comparison of candidate nodes, which must include a ``text`` column."""

    def __init__(self, similarity: Similarity, cell_bytes: int):
        self._similarity = similarity
        self._compare = partial(_find_spanning_edges, similarity)
        clamped_bytes = F.least(
            F.greatest("bytes", F.lit(_MIN_TEXT_BYTES)), F.lit(cell_bytes)
        )
        self._cells = F.ceil(F.sum(clamped_bytes) / cell_bytes).alias("cells")

    def groups(self, members: DataFrame) -> DataFrame:
        """Assign each ``node`` a ``group``: the id of one node in its connected component."""
        members = materialize(self._clans(members))
        components = materialize(
            connected_components(self._links(self._clan_tiles(members)))
        )
        group_ids = components.groupBy("component").agg(F.min("node").alias("group"))
        node_groups = join_lookup(components, group_ids, ["component"]).select(
            "node", "group"
        )
        labels = members.select("node", "label")
        labelled = join_lookup(
            labels, node_groups.toDF("label", "group"), ["label"], "left"
        )
        return labelled.select("node", F.coalesce("group", "label").alias("group"))

    def _links(self, tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("tile", "side", "label", "text")
        return apply_per_group(tiles, "tile", self._compare, "a long, b long")

    def _clans(self, members: DataFrame) -> DataFrame:
        """Assign each member a cluster (``clan``) and a ``label``.

        Members that match their block's centre are labelled with it and get an odd cluster id.
        The rest are labelled with their own node id and get an even cluster id.
        """
        centre = F.max_by("node", F.struct("typical", "node")).alias("centre")
        blocks = members.groupBy("family").agg(centre, self._cells)
        members = join_lookup(members, blocks, ["family"])
        is_centre = F.col("node") == F.col("centre")
        cell_ids = F.when(is_centre, _all_cell_ids("cells")).otherwise(
            F.array(_node_cell_id())
        )
        tile_cols = {
            "tile": F.struct("family", "cell"),
            "side": F.when(is_centre, _ROW).otherwise(_COLUMN),
            "label": F.col("node"),
        }
        edges = self._links(
            members.withColumn("cell", F.explode(cell_ids)).withColumns(tile_cols)
        )
        degrees = (
            edges.select(F.explode(F.array("a", "b")).alias("node"))
            .groupBy("node")
            .count()
        )
        is_matched = F.isnotnull("count")
        label = (
            F.when(is_matched, F.col("centre")).otherwise(F.col("node")).alias("label")
        )
        cluster_id = (2 * F.col("family") + is_matched.cast("int")).alias("clan")
        members = members.join(degrees, "node", "left")
        passthrough_cols = ("node", "rare", "meetings", "n_shingles", "bytes", "text")
        return members.select(*passthrough_cols, cluster_id, label)

    def _entrants(self, members: DataFrame) -> DataFrame:
        """Return a row per member and ``partner``, with its subgroup and both sides' cell counts."""
        members = members.withColumn("circle", F.lit(_WHOLE_CLUSTER).cast("long"))
        sizes = members.groupBy("clan").agg(self._cells)
        pairs = _find_cluster_pairs(members).join(
            sizes.toDF("partner", "partner_cells"), "partner"
        )
        is_large = F.greatest("cells", "partner_cells") > 1
        pairs, metrics = materialize_with_metrics(
            pairs.join(sizes, "clan"), crowded=F.count_if(is_large)
        )
        small_pair_members = join_lookup(members, pairs.filter(~is_large), ["clan"])
        if not metrics["crowded"]:
            return small_pair_members
        large_pairs = pairs.filter(is_large).select(*_CLUSTER_PAIR_KEY)
        candidate_nodes = find_candidate_nodes(members, large_pairs, self._similarity)
        candidates = join_lookup(members, candidate_nodes, ["node"])
        needs_split = F.least("cells", "partner_cells") > _MAX_UNSPLIT_CELLS
        pair_sizes, metrics = materialize_with_metrics(
            self._sides(candidates), vast=F.count_if(needs_split)
        )
        unsplit = small_pair_members.unionByName(
            join_lookup(candidates, pair_sizes.filter(~needs_split), _SUBGROUP_KEY)
        )
        if not metrics["vast"]:
            return unsplit
        candidates = join_lookup(
            candidates,
            pair_sizes.filter(needs_split).select(*_CLUSTER_PAIR_KEY),
            _CLUSTER_PAIR_KEY,
            "left_semi",
        )
        return unsplit.unionByName(
            self._in_circles(materialize(candidates.drop("circle")))
        )

    def _in_circles(self, candidates: DataFrame) -> DataFrame:
        """Split large cluster pairs so nodes are compared only within a subgroup (``circle``)."""
        nodes = candidates.select("node", "n_shingles", "text").repartition("node")
        subgroups = assign_subgroups(
            materialize(nodes.dropDuplicates(["node"])), self._similarity
        )
        subgroups, n_nodes = materialize_with_count(subgroups)
        bucket = F.pmod(F.xxhash64("circle"), F.lit(n_nodes // _POOLED_NODES + 1))
        candidates = join_lookup(
            candidates, subgroups.withColumn("circle", bucket), ["node"]
        )
        return join_lookup(candidates, self._sides(candidates), _SUBGROUP_KEY)

    def _sides(self, candidates: DataFrame) -> DataFrame:
        """Compute ``cells`` and ``partner_cells`` for subgroups with candidates in both clusters."""
        sizes = candidates.groupBy(*_SUBGROUP_KEY).agg(self._cells)
        return sizes.join(
            sizes.toDF("partner", "clan", "circle", "partner_cells"), _SUBGROUP_KEY
        )

    def _clan_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles for cluster pairs by replicating each member once per partner cell."""
        rows = self._entrants(members)
        own_cell = named_struct(clan=F.col("clan"), cell=_node_cell_id())
        partner_cell = named_struct(clan=F.col("partner"), cell=F.col("facing"))
        row = F.least(own_cell, partner_cell)
        column = F.greatest(own_cell, partner_cell)
        tile_cols = {
            "tile": named_struct(circle=F.col("circle"), row=row, column=column),
            "side": F.when(own_cell < partner_cell, _ROW)
            .when(own_cell > partner_cell, _COLUMN)
            .otherwise(_BOTH),
        }
        return rows.withColumn(
            "facing", F.explode(_all_cell_ids("partner_cells"))
        ).withColumns(tile_cols)


def _find_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return cluster pairs (``clan``, ``partner``) sharing enough posting lists to possibly match.

    A cluster of unmatched nodes is paired with itself if its nodes co-occur with each other.
    """
    postings = members.select("clan", "meetings", F.explode("rare").alias("value"))
    cluster_postings = postings.groupBy("value", "clan").agg(
        F.min("meetings"), F.count("*")
    )
    cooccurrences = cluster_postings.toDF("value", "clan", "needs", "nodes").join(
        cluster_postings.toDF("value", "partner", "partner_needs", "partner_nodes"),
        "value",
    )
    allow_self_pair = (F.col("clan") % 2 == 0) & (F.least("nodes", "partner_nodes") > 1)
    cooccurrences = cooccurrences.filter(
        (F.col("clan") != F.col("partner")) | allow_self_pair
    )
    meets_threshold = (F.count("*") >= F.min(F.least("needs", "partner_needs"))).alias(
        "enough"
    )
    return (
        cooccurrences.groupBy("clan", "partner")
        .agg(meets_threshold)
        .filter("enough")
        .drop("enough")
    )


def _node_cell_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("cells"))


def _all_cell_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _find_spanning_edges(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return edges (``a``, ``b``) between labels that span the tile's connected components."""
    tile = tile.sort_by("side")
    n_rows, n_columns, n_both = np.bincount(tile["side"].to_numpy(), minlength=3)
    pair_mask = (
        ~np.tri(n_both, dtype=bool) if n_both else np.ones((n_rows, n_columns), bool)
    )
    a, b = np.nonzero(
        similarity.links(tile["text"], pair_mask) if pair_mask.any() else pair_mask
    )
    b, root = b + n_rows, np.arange(tile.num_rows)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    labels = tile["label"].to_numpy()
    edges = np.unique(
        np.column_stack([labels, labels[root]])[labels != labels[root]], axis=0
    )
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
