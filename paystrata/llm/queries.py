"""Queries that run each operator over the corpus in a folder and return per-document reports.

Large results are reported as checksums, so runs can be compared without storing the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.corpus import read_documents, read_table
from paystrata.llm.decontamination import find_contamination
from paystrata.llm.expressions import sha256_of_list
from paystrata.llm.host_rules import evaluate_documents
from paystrata.llm.licences import find_licences
from paystrata.llm.near_duplicates import find_near_duplicates
from paystrata.llm.packing import pack_documents
from paystrata.llm.personal_data import find_personal_data
from paystrata.llm.repeated_passages import remove_repeated_passages
from paystrata.llm.rule_ensemble import fit_rule_ensemble, score_documents
from paystrata.llm.secrets import BASE_KINDS, find_secrets
from paystrata.llm.sketches import Similarity
from paystrata.llm.spans import covered_length, format_spans
from paystrata.llm.token_files import read_token_files, write_token_files
from paystrata.llm.tokenization import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    Encoding,
    tokenizer_file,
)
from paystrata.sources.scratch import create_scratch_folder

GOOD_QUALITY_SCORE = 0.7


def _build_span_report(
    detections: DataFrame, base: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha256_of_list(format_spans(base)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and whether it and its host pass the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return evaluate_documents(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential ``spans``, with counts and a checksum of the base spans."""
    base_spans = F.filter("spans", lambda span: span.kind.isin(*BASE_KINDS))
    return _build_span_report(
        find_secrets(read_documents(spark, folder)), base_spans, BASE_KINDS
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences detected in each document and the best match ``score`` (0 if none).

    ``n_base`` counts base phrase matches; ``first_word`` and ``last_word`` are the start positions
    of the first and last of them.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match.base)
    return find_licences(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII ``spans``, with counts and a checksum of the base spans."""
    detections = find_personal_data(read_documents(spark, folder))
    base_spans = F.filter("spans", lambda span: span.base)
    return _build_span_report(detections, base_spans, ("email", "ip", "card", "phone"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and report on each document."""
    output_folder = create_scratch_folder(spark, "tokens")
    encoding = Encoding.from_file(tokenizer_file(BYTE_TOKENIZER))
    write_token_files(read_documents(spark, folder), output_folder, encoding)
    stored = read_token_files(spark, output_folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, using 3-word shingles and 0.85 similarity."""
    similarity = Similarity(shingle_words=3, percent=85)
    return find_near_duplicates(read_documents(spark, folder), similarity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the placement of each document piece in 2,048-token training sequences."""
    encoding = Encoding.from_file(tokenizer_file(WORD_TOKENIZER))
    return pack_documents(read_documents(spark, folder), encoding).drop("ids")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, items and longest match."""
    benchmark = read_table(spark, folder, "benchmark")
    contamination = find_contamination(read_documents(spark, folder), benchmark)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("hits.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        covered_length(F.col("hits")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        sha256_of_list(item_ids).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.col("longest.start").cast("long").alias("longest_start"),
        (F.col("longest.end") - F.col("longest.start"))
        .cast("long")
        .alias("longest_words"),
        F.col("longest.item_id").alias("longest_item"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report per-document stats."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a rule ensemble with a quarter of the labels held out, then score every document."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    docs = read_documents(spark, folder)
    model = fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
