"""Batch ingestion of transfer files into bronze."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.layers.bronze import (
    INGESTED_AT,
    build_bronze_transfers,
    get_source_schema,
)
from paystrata.operators.merge import append_missing_keyless
from paystrata.quality.files import check_schema_compatibility
from paystrata.schemas import amount_as_text
from paystrata.sources.discovery import parse_inferred_records
from paystrata.sources.lake import transfers_table
from paystrata.sources.landing import parse_records, read_documents, read_records
from paystrata.sources.scratch import materialize

log = logging.getLogger(__name__)


def ingest_transfers(
    spark: SparkSession,
    landing: str,
    bronze: str,
    schema: StructType | None = None,
    *,
    widen: bool = False,
    now: datetime | None = None,
    resume: bool = False,
) -> int:
    """Append the records of every file in the landing folder to bronze and return the row count.

    Without a ``schema``, all inferred fields are kept and amounts retain their raw values. A load
    with a new field is rejected entirely, unless ``widen`` enables schema evolution. Each run
    reloads the whole folder; ``streaming.ingest.ingest_new_transfer_files`` loads each file once.
    With ``resume``, rows already written by an interrupted run with the same ``now`` are skipped.
    """
    table = transfers_table(spark, bronze)
    table_schema = table.schema()
    if schema is None:
        records = parse_inferred_records(read_documents(spark, landing), table_schema)
    else:
        records = read_records(spark, landing, amount_as_text(schema))
    rows = build_bronze_transfers(
        records, table_schema or schema or records.schema, now
    )
    if widen:
        table.widen(rows.schema)
    row_count = (
        append_missing_keyless(table, rows, INGESTED_AT)
        if resume
        else table.append(rows)
    )
    log.info("loaded %d transfer records into %s", row_count, table.path)
    return row_count


def ingest_compatible_files(files: DataFrame, bronze: str) -> DataFrame:
    """Append the files compatible with the existing bronze schema and return a per-file report.

    ``files`` has the schema returned by ``landing.read_files``. A rejected file does not block the
    others.
    """
    table = transfers_table(files.sparkSession, bronze)
    schema = get_source_schema(table.read().schema)
    results = materialize(check_schema_compatibility(files, schema))
    rejected = results.filter(F.col("verdict") != "accepted")
    accepted = files.join(rejected, "file_name", "left_anti")
    table.append(
        build_bronze_transfers(parse_records(accepted, amount_as_text(schema)), schema)
    )
    rows_appended = F.when(F.col("verdict") == "accepted", F.col("records")).otherwise(
        0
    )
    return results.select(
        "file_name", "verdict", "fields", rows_appended.alias("rows_appended")
    )
