"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def compute_pagerank(
    weights: Mapping[tuple, float], damping: float = 0.85
) -> dict[Hashable, float]:
    """Compute PageRank by solving the linear system for its fixed point."""
    node_indices = {
        node: index
        for index, node in enumerate({node for edge in weights for node in edge})
    }
    node_count = len(node_indices)
    transition = numpy.zeros((node_count, node_count))
    for (source, target), weight in weights.items():
        transition[node_indices[target], node_indices[source]] = weight
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    teleport = numpy.full(node_count, (1 - damping) / node_count)
    return dict(
        zip(
            node_indices,
            numpy.linalg.solve(numpy.eye(node_count) - damping * transition, teleport),
        )
    )


def fit_isotonic_regression(
    successes: Sequence[int], trials: Sequence[int]
) -> list[float]:
    """Fit each index as the max over interval starts of the min success rate over interval ends."""
    success_sums = numpy.cumsum([0, *successes])
    trial_sums = numpy.cumsum([0, *trials])

    def fit_at(index: int) -> float:
        starts = slice(None, index + 1)
        ends = slice(index + 1, None)
        interval_successes = success_sums[None, ends] - success_sums[starts, None]
        return (
            (interval_successes / (trial_sums[None, ends] - trial_sums[starts, None]))
            .min(axis=1)
            .max()
        )

    return [fit_at(index) for index in range(len(successes))]


def roc_area(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    labels, scores = numpy.array(labels), numpy.array(scores)
    negative_scores = scores[~labels]
    concordances = [
        numpy.sign(positive_score - negative_scores).mean()
        for positive_score in scores[labels]
    ]
    return (numpy.mean(concordances) + 1) / 2


def log_loss(labels: Sequence[bool], probabilities: Sequence[float]) -> float:
    probabilities = numpy.array(probabilities)
    return -numpy.log(numpy.where(labels, probabilities, 1 - probabilities)).mean()


def count_values_by_key(
    rows: Iterable[dict], keys: Sequence[str], value_column: str
) -> dict[tuple, Counter]:
    """Count occurrences of each value in ``value_column``, grouped by ``keys``."""
    counts: dict[tuple, Counter] = {}
    for row in rows:
        counts.setdefault(tuple(row[key] for key in keys), Counter())[
            row[value_column]
        ] += 1
    return counts
