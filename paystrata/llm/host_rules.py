"""Document-level quality rules and host-level blocking based on document failure rates.

If most of a host's documents are low quality, the rest are rejected too. Small samples (such as two
failures out of two) are unreliable, so each host's failure rate is shrunk towards the mean across
hosts using a beta prior fitted to the corpus. Everything is implemented as DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.corpus import to_document_struct
from paystrata.llm.expressions import text_or_empty
from paystrata.llm.statistics import text_statistics
from paystrata.operators.skew import join_lookup
from paystrata.sources.scratch import materialize

# Minimum weight of the prior, in documents, regardless of the variance between hosts.
MIN_PRIOR_DOCUMENTS = 10.0

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)"


@dataclass(frozen=True)
class QualityThresholds:
    """Document and host thresholds. Document ratios are percentages of its words or lines."""

    min_words: int = 50
    max_repeated_words: int = 50
    max_symbols: int = 25
    max_duplicate_lines: int = 70
    max_mean_word_chars: int = 25
    max_host_failure_rate: float = 0.5

    def failures(self, stats: Column) -> dict[str, Column]:
        """Map each rule name to its failure condition on a ``text_statistics`` struct."""
        n_words, n_lines = stats.n_words, stats.n_lines
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * stats.n_repeat_words
            > self.max_repeated_words * n_words,
            "symbols": 100 * stats.n_symbols > self.max_symbols * n_words,
            "duplicate_lines": 100 * stats.n_dup_lines
            > self.max_duplicate_lines * n_lines,
            "long_words": stats.word_chars > self.max_mean_word_chars * n_words,
        }


def extract_domain(source: Column) -> Column:
    """Extract a URL's lowercase host, without ``www.`` or port. Bare names are also accepted."""
    host = F.regexp_extract(F.lower(F.trim(source.cast("string"))), _HOST_PATTERN, 1)
    return F.nullif(host, F.lit(""))


def fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and weight (in documents).

    Uses the method of moments, weighting hosts equally so that a large host cannot dominate.
    Sampling variance is subtracted from the observed variance of the rates. If none remains, the
    hosts are treated as homogeneous and the prior's weight is the total document count.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, noise, total_docs = host_counts.agg(
        F.avg(failure_rate),
        F.var_pop(failure_rate),
        F.avg(1 / F.col("documents")),
        F.sum("documents"),
    ).first()
    if not total_docs or mean in (0, 1) or noise == 1:
        return mean or 0.0, MIN_PRIOR_DOCUMENTS
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    weight = min(1 / correlation - 1, total_docs) if correlation > 0 else total_docs
    return mean, max(float(weight), MIN_PRIOR_DOCUMENTS)


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed failure rate and a blocked flag."""
    host_counts = materialize(
        rule_results.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    mean, weight = fit_prior(host_counts)
    rate = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_cols: list[str], rules: QualityThresholds
) -> DataFrame:
    """Evaluate the rules, nesting passthrough columns under ``document`` to avoid name collisions."""
    doc_stats = materialize(
        docs.select(
            to_document_struct(passthrough_cols),
            text_statistics(text_or_empty()).alias("counts"),
            extract_domain(F.col("source")).alias("host"),
        )
    )
    failed_rules = [
        F.when(fails, name) for name, fails in rules.failures(F.col("counts")).items()
    ]
    rule_results = doc_stats.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )
    rule_results = rule_results.withColumn("failed", F.size("failed_rules") > 0)
    hosts = evaluate_hosts(rule_results, rules.max_host_failure_rate).drop(
        "documents", "failures"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    result_cols = {"host_blocked": is_blocked, "kept": ~F.col("failed") & ~is_blocked}
    return join_lookup(rule_results, hosts, ["host"], "left").withColumns(result_cols)


def evaluate_documents(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``failed_rules``, host results and ``kept`` per row.

    A document is kept if it passes every rule and the host of its ``source`` is not blocked (see
    ``extract_domain``). Null text is treated as empty and fails as too short. Documents without a
    source are subject only to the document rules. Every row is counted and evaluated, including
    duplicates and rows with a null id. Values exactly at a threshold pass. Other columns are
    ignored, and empty input produces empty output.
    """
    result_cols = ("failed_rules", "host", "host_failure_rate", "host_blocked", "kept")
    return _apply_quality_rules(docs, ["doc_id"], rules).select(
        "document.*", "counts.*", *result_cols
    )


def drop_rejected(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with all original columns unchanged."""
    return (
        _apply_quality_rules(docs, docs.columns, rules)
        .filter("kept")
        .select("document.*")
    )
