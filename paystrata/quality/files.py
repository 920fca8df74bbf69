"""Audits of transfer files, given as rows of ``file_name``, ``landed_at`` and ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from paystrata.functions import payloads
from paystrata.quality.fields import aggregate_fields
from paystrata.schemas import TRANSFER_RECORD, fields_through
from paystrata.sources.landing import is_document


def _record_count(text: Column) -> Column:
    return F.array_size(
        payloads.parse_document(text, fields_through(TRANSFER_RECORD, "txn_id"))
    )


def _is_single_object(text: Column) -> Column:
    is_parseable = F.isnotnull(_record_count(text))
    return (
        payloads.starts_with_object(text)
        & is_parseable
        & payloads.is_single_json_value(text)
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Classify each file's JSON layout and count the records ingestion loads or silently skips."""
    body = F.col("body")
    lines = F.filter(F.split(body, "\n"), lambda line: ~payloads.is_blank(line))
    shape = (
        F.when(~is_document("file_name"), "ignored")
        .when(payloads.is_blank(body), "empty")
        .when(F.isnull("records"), "unreadable")
        .when(
            payloads.is_single_json_value(body),
            F.when(payloads.starts_with_object(body), "object").otherwise("array"),
        )
        .when(F.forall(lines, _is_single_object), "lines")
        .otherwise("unreadable")
    )
    loaded = F.when(F.col("shape").isin("array", "object", "lines"), F.col("records"))
    skipped = F.when(F.col("shape") == "lines", F.array_size(lines) - 1)
    classified = files.withColumn("records", _record_count(body)).withColumn(
        "shape", shape
    )
    return classified.select(
        "file_name",
        "landed_at",
        "shape",
        F.octet_length(body).cast("long").alias("body_bytes"),
        loaded.otherwise(0).cast("long").alias("records_loaded"),
        skipped.otherwise(0).cast("long").alias("records_skipped"),
    )


def discover_fields(files: DataFrame) -> DataFrame:
    """List each field path and JSON type with its counts and first and last landing times."""
    records = files.filter(is_document("file_name")).select(
        "file_name",
        "landed_at",
        F.lit(1).alias("records"),
        F.explode(payloads.parse_document_texts("body")).alias("text"),
    )
    field_counts = aggregate_fields(
        records, ["file_name", "landed_at"], {"records": F.sum}
    )
    by_field = field_counts.groupBy("field_path", "json_type")
    return by_field.agg(
        F.sum("records").alias("record_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _compatible_json_types(field: StructField) -> list[str]:
    match field.dataType:
        case IntegralType():
            return ["integer"]
        case NumericType():
            return ["integer", "fraction"]
        case BooleanType():
            return ["boolean"]
        case StructType():
            return ["object"]
        case ArrayType():
            return ["array"]
        case _ if field.name == "amount":
            # A table that stores raw amounts accepts both JSON strings and numbers.
            return ["string", "integer", "fraction"]
        case _:
            return ["string"]


def check_schema_compatibility(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate each document against ``schema``.

    Return its ``verdict``, the offending ``fields`` and its number of ``records``. The verdict is
    ``unreadable``, ``new_column``, ``changed_type`` or ``accepted``, whichever applies first.
    A known field may be null or absent; an unknown field counts as new even if it is null.
    Each file is validated in the task that reads it, without a shuffle.
    """
    allowed = [
        f"{json_type} {field.name}"
        for field in schema
        for json_type in ("null", *_compatible_json_types(field))
    ]

    def is_incompatible(name: Column, json_type: Column) -> Column:
        return ~F.concat_ws(" ", json_type, name).isin(allowed)

    def find_mismatches(record: Column) -> Column:
        sql_types = F.transform_values(
            record, lambda _, value: F.schema_of_variant(value)
        )
        json_types = F.transform_values(
            sql_types, lambda _, sql_type: payloads.json_type(sql_type)
        )
        return F.map_keys(F.map_filter(json_types, is_incompatible))

    documents = files.filter(is_document("file_name"))
    parsed = documents.select(
        "file_name", payloads.parse_document_fields("body").alias("records")
    )
    validated = parsed.select(
        "file_name",
        F.array_size("records").cast("long").alias("records"),
        F.sort_array(
            F.array_distinct(F.flatten(F.transform("records", find_mismatches)))
        ).alias("misfits"),
    ).withColumn("unknown", F.array_except("misfits", F.lit(schema.names)))
    has_unknown = F.array_size("unknown") > 0
    has_mismatch = F.array_size("misfits") > 0
    verdict = (
        F.when(F.isnull("records"), "unreadable")
        .when(has_unknown, "new_column")
        .when(has_mismatch, "changed_type")
        .otherwise("accepted")
    )
    invalid_fields = F.when(has_unknown, F.col("unknown")).when(
        has_mismatch, F.col("misfits")
    )
    fields = F.array_join(invalid_fields, ",")
    return validated.select(
        "file_name", verdict.alias("verdict"), fields.alias("fields"), "records"
    )
