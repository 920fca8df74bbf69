"""Readers for the landing folder, where transfers arrive as ``.json`` files.

Each file is one JSON document. An array yields one row per object and an object yields one row,
so only the first record of a JSON Lines file is read. An empty file yields no rows. A malformed
file yields one all-null row, which keeps the file visible in bronze.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from paystrata.functions.payloads import (
    JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    parse_document,
)
from paystrata.functions.text import extract_file_name

SUFFIX = ".json"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DOCUMENT_READ_OPTIONS = {
    **JSON_OPTIONS,
    "multiLine": "true",
    "encoding": "UTF-8",
    "pathGlobFilter": f"*{SUFFIX}",
}


def is_document(file_name_col: str) -> Column:
    """Check whether a file name is eligible for ingestion; senders use temporary names first."""
    return F.col(file_name_col).endswith(SUFFIX)


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each non-empty landed file as a row of ``file_name``, ``landed_at`` and ``body``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(
        extract_file_name("path").alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def _load_documents(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = (
        reader.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .schema(_BINARY_FILE_SCHEMA)
    )
    body = F.col("content").cast("string").alias("body")
    return with_source_file(files.load(folder)).select(body, "_source_file")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``body`` and ``_source_file`` of every document."""
    return _load_documents(spark.read, folder)


def stream_documents(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each document once as it lands, with the same columns as ``read_documents``."""
    return _load_documents(_file_stream_reader(spark, files_per_batch), folder)


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge would skip a file moved in with a week-old modification time.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def infer_schema(documents: DataFrame, *, null_fields: bool = True) -> StructType:
    """Infer the documents' schema, including all-null fields if ``null_fields`` is true.

    Inference runs on the file contents. Given paths, Spark would look up every multi-line file
    again, sequentially, before starting any task.
    """
    spark = documents.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    json_dataset = getattr(documents.select("body")._jdf, "as")(string_encoder)
    reader = spark.read.options(**JSON_OPTIONS, dropFieldIfAllNull=not null_fields)
    inferred_schema = DataFrame(reader._jreader.json(json_dataset), spark).schema
    return StructType(
        [field for field in inferred_schema if field.name != CORRUPT_RECORD_COLUMN]
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file``, the URI of each row's input file, to a file scan."""
    return df.withColumn("_source_file", df.metadataColumn("_metadata")["file_path"])


def read_records(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read all records with their source file. Provide ``schema`` to skip the inference pass."""
    if schema is None:
        schema = infer_schema(read_documents(spark, folder))
    return with_source_file(
        spark.read.schema(schema).options(**_DOCUMENT_READ_OPTIONS).json(folder)
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each document's records once as it lands, with ``_source_file`` and ``_landed_at``."""
    reader = (
        _file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .options(**_DOCUMENT_READ_OPTIONS)
    )
    records = with_source_file(reader.json(folder))
    return records.withColumn("_landed_at", F.col("_metadata.file_modification_time"))


def records_in(body_col: str, schema: StructType) -> Column:
    """Parse a document into an array of records; malformed JSON yields one null record."""
    return F.coalesce(
        parse_document(body_col, schema), F.array(F.lit(None).cast(schema))
    )


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Like ``read_records``, but for files already loaded as rows, as by ``read_files``."""
    source_file = F.col("file_name").alias("_source_file")
    documents = files.filter(is_document("file_name"))
    return documents.select(F.inline(records_in("body", schema)), source_file)
