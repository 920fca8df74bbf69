"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.skew import HotKeys, find_hot_keys, salted_join
from paystrata.session import create_isolated_session
from paystrata.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    read_materialized,
)

_STEPS_BETWEEN_CHECKS = 8
_EDGES_PER_TASK = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another by an ``a``-``b`` edge.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node points to its neighbour
    with the smallest hash. The node's label is either that neighbour or the node it points to,
    whichever has the smaller hash, and nodes with the same label are merged. Each iteration fully
    contracts a star and shrinks a path by more than half, so long paths need O(log n) iterations.
    """
    contractions: list[tuple[DataFrame, HotKeys]] = []
    for iteration in count():
        edges_df, edge_count = materialize_with_count(_simplify_edges(edges_df))
        if not edge_count:
            break
        neighbours_df = edges_df.toDF("node", "other").union(edges_df.select("b", "a"))
        hot = find_hot_keys(neighbours_df, ["node"], edge_count)
        labels_df = materialize(_contraction_labels(neighbours_df, iteration, hot))
        contractions.append(
            (labels_df, find_hot_keys(labels_df, ["label"], edge_count))
        )
        for endpoint in ("a", "b"):
            edges_df = salted_join(
                edges_df,
                labels_df.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                hot=hot,
            )
        edges_df = edges_df.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))

    components_df = edges_df.toDF("node", "component")
    for labels_df, hot in reversed(contractions):
        joined_df = salted_join(
            labels_df, components_df.toDF("label", "component"), ["label"], "left", hot
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "label").alias("component")
        )
    return components_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _contraction_labels(
    neighbours_df: DataFrame, iteration: int, hot: HotKeys
) -> DataFrame:
    def hash_priority(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), col_name).alias("hash"),
            F.col(col_name).alias("name"),
        )

    # Apply the null filter that the join would infer for one side, so both sides reuse one shuffle.
    grouped_by_node = neighbours_df.filter(F.isnotnull("node")).groupBy("node")
    pointers_df = grouped_by_node.agg(
        F.min(hash_priority("other"))["name"].alias("via")
    )
    paths_df = salted_join(
        pointers_df, pointers_df.toDF("via", "end"), ["via"], hot=hot
    )
    return paths_df.select(
        "node",
        F.least(hash_priority("via"), hash_priority("end"))["name"].alias("label"),
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``rank`` and ``in_degree`` per ``node`` from unique ``source``, ``target`` edges.

    Rank is distributed in proportion to the edges' positive ``weight``, and ranks sum to 1.
    Dangling nodes distribute their rank uniformly. That only scales all ranks by the same factor,
    so the loop solves ``score = 1 + damping * inflow`` and normalizes once at the end.

    Each rank's relative error is at most ``tolerance``. The error is bounded both by the largest
    score increase in the last iteration and by the largest relative increase times the number of
    iterations. The second bound keeps the iteration count from growing with the largest hub.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = edges_df.sparkSession
    edges_df, edge_count = materialize_with_count(edges_df)
    nodes_df, links_df = _index_graph(edges_df, edge_count)
    hot = find_hot_keys(links_df, ["source"], edge_count)
    # Disable AQE: every iteration has the same plan and a known size, so replanning gains nothing.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edge_count // _EDGES_PER_TASK
    )
    loop_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    loop_session = create_isolated_session(spark, loop_conf)
    loop_inputs = read_materialized(nodes_df, loop_session), read_materialized(
        links_df, loop_session
    )
    scores_df = read_materialized(
        _iterate_until_converged(*loop_inputs, hot, damping, tolerance), spark
    )

    scored_nodes_df = nodes_df.join(scores_df, "id", "left").withColumn(
        "score", _score_or_default()
    )
    scored_nodes_df, metrics = materialize_with_metrics(
        scored_nodes_df, total=F.sum("score")
    )
    rank = F.col("score") / (metrics["total"] or 1.0)
    return scored_nodes_df.select("node", rank.alias("rank"), "in_degree")


def _score_or_default() -> Column:
    """Return the score, or 1 for nodes without incoming edges, which have no row in the loop."""
    return F.coalesce("score", F.lit(1.0))


def _iterate_until_converged(
    nodes_df: DataFrame,
    links_df: DataFrame,
    hot: HotKeys,
    damping: float,
    tolerance: float,
) -> DataFrame:
    next_score = (1 + damping * F.sum(F.col("share") * _score_or_default())).alias(
        "score"
    )

    def propagate_scores(scores_df: DataFrame) -> DataFrame:
        # Scores are the smaller side; a shuffle hash join avoids sorting the links every iteration.
        source_scores_df = (
            scores_df.select("id", "score").toDF("source", "score").hint("shuffle_hash")
        )
        contributions_df = salted_join(
            links_df, source_scores_df, ["source"], "left", hot
        )
        return contributions_df.groupBy("target").agg(next_score).toDF("id", "score")

    scores_df = nodes_df.select("id", F.lit(1.0).alias("score"))
    delta = F.col("score") - F.col("before")
    for iterations in count(_STEPS_BETWEEN_CHECKS + 1, _STEPS_BETWEEN_CHECKS):
        for _ in range(_STEPS_BETWEEN_CHECKS - 1):
            scores_df = propagate_scores(scores_df)
        previous_df = materialize(scores_df)
        comparison_df = propagate_scores(previous_df).join(
            previous_df.toDF("id", "before"), "id"
        )
        scores_df, metrics = materialize_with_metrics(
            comparison_df, absolute=F.max(delta), relative=F.max(delta / F.col("score"))
        )
        if (
            min(metrics["absolute"] or 0.0, iterations * (metrics["relative"] or 0.0))
            <= tolerance
        ):
            return scores_df


def _index_graph(edges_df: DataFrame, edge_count: int) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a numeric ``id``, and links with their ``share`` of the source's weight.

    The links are shuffled in every iteration, so they use numeric IDs instead of node names.
    """
    endpoints_df = edges_df.select(F.col("source").alias("node"), "weight").unionByName(
        edges_df.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.sum("weight").alias("sent"), F.count_if(F.isnull("weight")).alias("in_degree")
    )
    nodes_df = materialize(nodes_df.withColumn("id", F.monotonically_increasing_id()))
    links_df = edges_df
    for endpoint in ("source", "target"):
        lookup_df = nodes_df.select("node", "id", "sent").toDF(
            endpoint, f"{endpoint}_id", f"{endpoint}_sent"
        )
        links_df = salted_join(
            links_df,
            lookup_df,
            [endpoint],
            hot=find_hot_keys(edges_df, [endpoint], edge_count),
        )
    links_df = links_df.select(
        "source_id", "target_id", F.col("weight") / F.col("source_sent")
    )
    return nodes_df, materialize(links_df.toDF("source", "target", "share"))
