"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Each path from a root becomes a
rule: a conjunction of threshold conditions. Lasso logistic regression then fits the rule weights,
shrinking most to zero. The remaining rules are compiled into a single column expression, so
scoring needs no MLlib model.
"""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.expressions import text_or_empty
from paystrata.llm.lasso import fit_lasso_logistic
from paystrata.llm.statistics import text_features
from paystrata.operators.skew import join_lookup
from paystrata.sources.scratch import materialize_with_metrics, scratch_scope

_ROWS_PER_TASK = 50_000
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Column) -> Column:
    """Check that a feature struct satisfies every condition of the rule."""
    predicates = [
        (features[name] > threshold) == above for name, above, threshold in rule
    ]
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as an expression over a ``text_features`` struct."""
        terms = [
            holds(rule, features).cast("int") * w for rule, w in self.weights.items()
        ]
        all_terms = F.array(F.lit(self.intercept), *terms)
        return 1 / (
            1 + F.exp(-F.aggregate(all_terms, F.lit(0.0), lambda acc, term: acc + term))
        )

    def describe(self) -> str:
        """Format the model as one line per rule, sorted by descending absolute weight."""
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        weights = {
            tuple(map(Condition._make, rule)): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Labels are capped at ``max_labels``, keeping the lowest id hashes."""

    max_labels: int = 200_000
    trees: int = 16
    depth: int = 3
    penalty: float = 0.005
    seed: int = 0


@scratch_scope()
def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> RuleEnsemble:
    """Fit a model that predicts, from text alone, whether a ``doc_id`` has a ``quality`` of 1.

    Null ids and labels other than 0 or 1 are dropped. Multiple labels for a document are resolved
    by majority vote, with ties going to 1. Duplicate documents count once. If fewer than two
    classes remain, the model predicts the smoothed positive rate (0.5 if there are no labels).
    """
    labels_by_doc = labels.filter(
        F.col("quality").isin(0, 1) & F.isnotnull("doc_id")
    ).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(F.round(F.avg("quality")).alias("label"))
    majority_labels = majority_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_labels
    )
    labelled = join_lookup(docs.select("doc_id", "text"), majority_labels, ["doc_id"])
    examples = labelled.select(
        "doc_id", "label", text_features(text_or_empty()).alias("features")
    )
    examples, metrics = materialize_with_metrics(
        examples, count=F.count("*"), good=F.sum("label")
    )
    n_rows = metrics["count"]
    n_positive = metrics["good"] or 0
    if n_positive in (0, n_rows):
        return RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})

    # Use a few sorted partitions to keep each training step fast and random sampling reproducible.
    sorted_examples = examples.distinct().orderBy("doc_id", "features")
    examples = sorted_examples.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)).persist()
    try:
        return _fit_rule_weights(
            examples, _generate_rules(examples, config), config.penalty
        )
    finally:
        examples.unpersist()


def _generate_rules(examples: DataFrame, config: TrainingConfig) -> list[Rule]:
    feature_names = examples.schema["features"].dataType.names
    forest = RandomForestClassifier(
        numTrees=config.trees,
        maxDepth=config.depth,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=config.seed,
    ).fit(
        examples.select(
            "label", array_to_vector(F.array("features.*")).alias("features")
        )
    )
    return sorted(set(parse_tree_paths(forest.toDebugString, feature_names)))


def parse_tree_paths(debug_string: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Yield one rule per branch in MLlib's tree debug string, dropping redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], comparison == ">", float(threshold)
        )
        tightest = {
            (condition.feature, condition.above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest.values()))


def _fit_rule_weights(
    examples: DataFrame, rules: Sequence[Rule], penalty: float
) -> RuleEnsemble:
    """Fit weights on examples aggregated by matching rules, collecting at most one row per example."""
    rule_matches = F.array(*[holds(rule, F.col("features")) for rule in rules]).cast(
        "array<boolean>"
    )
    counts = examples.groupBy(rule_matches.alias("met")).agg(
        F.sum("label"), F.count("*")
    )
    patterns, positives, totals = counts.orderBy("met").toArrow().columns
    design_matrix = (
        pc.list_flatten(patterns).to_numpy().reshape(len(patterns), len(rules))
    )
    intercept, weights = fit_lasso_logistic(
        design_matrix, positives.to_numpy(), totals.to_numpy(), penalty
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` from 0 to 1 based on its full text.

    Null text is scored as empty text, whose features are all 0. Duplicate rows and null ids get no
    special handling. Other columns are ignored, and empty input yields an empty result.
    """
    featurized = docs.select("doc_id", text_features(text_or_empty()).alias("features"))
    return featurized.select(
        "doc_id", model.probability(F.col("features")).alias("score")
    )
