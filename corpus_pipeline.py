"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema. Handling of nulls, empty and long texts, ties,
duplicate rows and empty tables is documented on each stage's operator.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm.corpus import read_documents, read_table
from paystrata.llm.decontamination import drop_contaminated
from paystrata.llm.host_rules import drop_rejected
from paystrata.llm.near_duplicates import drop_near_duplicates
from paystrata.llm.packing import pack_documents
from paystrata.llm.personal_data import mask_personal_data
from paystrata.llm.tokenization import WORD_TOKENIZER, Encoding, tokenizer_file
from paystrata.session import build_session
from paystrata.sources.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts, and all documents from mostly low-quality hosts."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs, Encoding.from_file(tokenizer_file(WORD_TOKENIZER)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, corpus_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            result = stage(spark, docs, corpus_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
