"""Parse transfer documents with a declared or inferred schema."""

import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from paystrata.layers.bronze import LINEAGE_COLUMNS
from paystrata.schemas import TRANSFER_RECORD, amount_as_text
from paystrata.sources.landing import infer_schema, records_in


def parse_declared_records(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse records with ``schema``, reading the amount as a string. Keeps ``_source_file``."""
    return documents.select(
        F.inline(records_in("body", amount_as_text(schema))), "_source_file"
    )


def parse_inferred_records(
    documents: DataFrame, table_schema: StructType | None
) -> DataFrame:
    """Parse records into the feed's known fields, any inferred fields, then ``_source_file``.

    Known fields keep their declared types. Otherwise the first batch would determine whether
    later ones can hold fractional amounts. ``table_schema`` is the existing table's schema, if any.
    """
    # An all-null field has no inferable type and is compatible with any existing column type.
    inferred_schema = infer_schema(documents, null_fields=table_schema is None)
    extra_fields = [
        field for field in inferred_schema if field.name not in TRANSFER_RECORD.names
    ]
    schema = StructType([*amount_as_text(TRANSFER_RECORD), *extra_fields])
    renamed_schema = _disambiguate_field_names(
        schema, table_schema or TRANSFER_RECORD, LINEAGE_COLUMNS
    )
    records = records_in("body", schema).cast(ArrayType(renamed_schema))
    return documents.select(F.inline(records), "_source_file")


def _disambiguate_field_names(
    inferred: DataType, existing: DataType | None, reserved: Sequence[str] = ()
) -> DataType:
    """Recursively suffix each ambiguous field name with a checksum of that name.

    A name is ambiguous if it is reserved, or if it is new to the table and differs from another
    name only in case.
    """
    if isinstance(inferred, ArrayType):
        return ArrayType(
            _disambiguate_field_names(
                inferred.elementType, getattr(existing, "elementType", None)
            )
        )
    if not isinstance(inferred, StructType):
        return inferred
    existing_types = {
        field.name: field.dataType for field in getattr(existing, "fields", ())
    }
    name_counts = Counter(
        name.lower() for name in {*inferred.names, *existing_types, *reserved}
    )

    def resolve_name(name: str) -> str:
        is_ambiguous = name in reserved or (
            name not in existing_types and name_counts[name.lower()] > 1
        )
        suffixed_name = f"{name}_{zlib.crc32(name.encode()):08x}"
        return (
            suffixed_name if is_ambiguous or suffixed_name in existing_types else name
        )

    types = {resolve_name(field.name): field.dataType for field in inferred}
    return StructType(
        [
            StructField(
                name, _disambiguate_field_names(dtype, existing_types.get(name))
            )
            for name, dtype in types.items()
        ]
    )
