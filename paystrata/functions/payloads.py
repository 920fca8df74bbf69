"""Permissive parsing of JSON messages and documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from paystrata.functions.columns import ColumnOrName, column
from paystrata.schemas import with_fields

CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Setting the corrupt record column explicitly also disables schema pruning for ``from_json``,
# which would hide type mismatches from checks on that column.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Prevent the strings "NaN" and "Infinity" from being parsed as numbers.
_MESSAGE_OPTIONS = {**JSON_OPTIONS, "allowNonNumericNumbers": "false"}

_VARIANT_MAP_TYPE = MapType(StringType(), VariantType())


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(column(value).cast("string"))


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a string or binary value is null, empty or only whitespace."""
    value = column(value)
    return value.isNull() | (F.btrim(value.cast("string"), F.lit(" \t\n\r\f\v")) == "")


def decode_json_text(value: ColumnOrName) -> Column:
    """Decode bytes, returning null unless they are valid UTF-8 and exactly one JSON value."""
    return F.when(is_single_json_value(decode_utf8(value)), decode_utf8(value))


def parse_payload(value: ColumnOrName, schema: StructType) -> Column:
    """Parse the bytes of a UTF-8 JSON object.

    Unknown fields are ignored, and a type mismatch nulls only the affected field. All fields are
    null if the input is not a valid UTF-8 JSON object or has trailing content.
    """
    return F.from_json(decode_json_text(value), schema, _MESSAGE_OPTIONS)


def parse_payload_with_errors(value: ColumnOrName, schema: StructType) -> Column:
    """Parse like ``parse_payload``, adding ``CORRUPT_RECORD_COLUMN`` (null only on success)."""
    # Input that is not a JSON value would yield a null struct, so substitute malformed JSON.
    text = F.coalesce(decode_json_text(value), F.lit("?"))
    return F.from_json(
        text,
        with_fields(schema, **{CORRUPT_RECORD_COLUMN: StringType()}),
        _MESSAGE_OPTIONS,
    )


def _validate_object_array(text: ColumnOrName, parsed: Column) -> Column:
    # Bind the parsed value to a lambda argument so it is evaluated only once.
    validated = F.transform(
        F.array(parsed), lambda items: F.when(F.forall(items, F.isnotnull), items)
    )
    return F.when(is_blank(text), F.array()).otherwise(validated[0])


def starts_with_object(text: ColumnOrName) -> Column:
    """Check whether a JSON string starts with an object."""
    return column(text).rlike(r"^\s*\{")


def parse_document(text: ColumnOrName, schema: StructType) -> Column:
    """Parse records from the first JSON document in a string: one object or an array of objects.

    Returns an empty array for blank input and null for anything else.
    """
    return _validate_object_array(
        text, F.from_json(text, ArrayType(schema), JSON_OPTIONS)
    )


def parse_fields(text: ColumnOrName) -> Column:
    """Parse a JSON object of unknown schema into a map from field names to variants."""
    return F.from_json(text, _VARIANT_MAP_TYPE, JSON_OPTIONS)


def parse_document_texts(text: ColumnOrName) -> Column:
    """Parse like ``parse_document``, but into JSON strings that preserve numeric notation."""
    array_records = F.from_json(text, ArrayType(StringType()), JSON_OPTIONS)
    records = F.when(starts_with_object(text), F.array(text)).otherwise(array_records)
    return F.when(F.isnotnull(parse_document_fields(text)) & ~is_blank(text), records)


def infer_field_types(text: ColumnOrName) -> Column:
    """Return each JSON field's ``name``, ``json_type`` and, for objects, ``nested`` JSON."""
    raw_fields = F.from_json(text, MapType(StringType(), StringType()), JSON_OPTIONS)

    def describe_field(field: Column, raw_value: Column) -> Column:
        variant_type = F.schema_of_variant(field["value"]).alias("kind")
        return F.struct(
            field["key"].alias("name"), variant_type, raw_value.alias("text")
        )

    return F.transform(
        F.zip_with(
            F.map_entries(parse_fields(text)), F.map_values(raw_fields), describe_field
        ),
        lambda field: F.struct(
            field["name"].alias("name"),
            json_type(field.kind).alias("json_type"),
            F.when(field.kind.startswith("OBJECT"), field.text).alias("nested"),
        ),
    )


def parse_document_fields(text: ColumnOrName) -> Column:
    """Parse like ``parse_document`` without a schema, into one ``parse_fields`` map per record."""
    array_records = F.from_json(text, ArrayType(_VARIANT_MAP_TYPE), JSON_OPTIONS)
    single_record = F.array(parse_fields(text))
    return _validate_object_array(
        text, F.when(starts_with_object(text), single_record).otherwise(array_records)
    )


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check for exactly one JSON value with no trailing content, which Spark's parsers ignore.

    Only such a string adds exactly one element to any JSON array it is embedded in.
    """

    def count_wrapped_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return count_wrapped_elements("]").eqNullSafe(1) & count_wrapped_elements(
        ",0]"
    ).eqNullSafe(2)


def json_type(variant_type: ColumnOrName) -> Column:
    """Map a ``schema_of_variant`` result to a JSON type name, classifying numbers by notation."""
    type_name = column(variant_type)
    # An integer that overflows 64 bits is parsed as a decimal of 19 or more digits.
    is_integer = (type_name == "BIGINT") | type_name.rlike(r"^DECIMAL\((19|[23]\d),0\)")
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name.isNull() | (type_name == "VOID"), "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.startswith("ARRAY"), "array")
        .when(is_integer, "integer")
        .otherwise("fraction")
    )
