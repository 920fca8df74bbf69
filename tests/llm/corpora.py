"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "chosen",
        "chunk",
        "count",
        "counts",
        "document",
        "failed",
        "features",
        "fingerprint",
    ),
    *(
        "found",
        "host",
        "identity",
        "ids",
        "item_id",
        "kept",
        "label",
        "length",
        "n_words",
        "new",
    ),
    *(
        "node",
        "odd.name",
        "quality",
        "scan",
        "score",
        "sketch",
        "spans",
        "start",
        "task",
        "_salt",
    ),
)

DocumentRow = tuple[int | None, str | None]

_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "dé",
    "en",
    "fu",
    "gri",
    "ho",
    "is",
    "ño",
    "pa",
    "sto",
    "ür",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators))
        .strip()
        .capitalize()
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[DocumentRow]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, duplicate rows and ties."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (1004, "one"),
        (1005, "ONE"),
        (1006, "Two\u00a0words \x00 and 😀 \u0130K\u212a\ufeff\u2028 <|endoftext|>."),
        (1007, generate_text(1007, 40_000)),
        (1008, "la " * 20_000),
        (1009, "7" * 30_000),
        (1010, generate_text(1010, 80)),
        (1010, generate_text(1010, 80)),
        (1011, generate_text(1011, 70)),
        (1011, generate_text(1012, 70)),
        (-5, generate_text(1013, 60)),
        (None, generate_text(1013, 60)),
        (None, generate_text(1014, 60)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[DocumentRow],
    sources: Sequence[str | None] = ("a", "b", None),
) -> DataFrame:
    """Build a documents DataFrame with three partitions, assigning sources round-robin."""
    records = [
        (
            doc_id,
            text,
            None,
            sources[i % len(sources)],
            text if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    ]
    return rows.select("*", *[F.lit("mine").alias(name) for name in missing_columns])
