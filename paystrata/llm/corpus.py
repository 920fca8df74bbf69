"""Helpers for a corpus: a folder of ``documents``, ``benchmark`` and ``labels`` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.columns import column
from paystrata.llm.expressions import text_or_empty
from paystrata.sources.filesystem import StoragePath

_SMALL_FILE_BYTES = range(2**20, 64 * 2**20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning a single small file (one row group) to use all cores."""
    docs = read_table(spark, folder, "documents")
    if (
        StoragePath(spark, f"{folder}/documents.parquet").file_size() or 0
    ) in _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def to_document_struct(col_names: list[str]) -> Column:
    """Pack columns into a ``document`` struct to avoid name collisions with operator columns."""
    return F.struct(*map(column, col_names)).alias("document")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and, if ``n_chars`` is present, recompute it where the text changed."""
    doc, new_text = F.col("document"), F.col("new")
    n_chars = F.when(new_text.eqNullSafe(doc["text"]), doc["n_chars"]).otherwise(
        F.length(new_text)
    )
    updates = {"text": new_text, "n_chars": n_chars}
    packed_df = docs.select(to_document_struct(docs.columns), text.alias("new"))
    return packed_df.select(
        *[updates.get(name, doc[name]).alias(name) for name in docs.columns]
    )
