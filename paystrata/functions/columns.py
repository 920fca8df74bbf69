"""Helpers for working with columns of arbitrary names and types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return value if isinstance(value, Column) else F.expr(quoted(value))


def is_one_of(value: ColumnOrName, choices: Iterable) -> Column:
    """Apply a null-safe ``isin`` that matches null to ``None`` and never returns null."""
    value, choices = column(value), list(choices)
    matches_non_null = value.isNotNull() & value.isin(
        [choice for choice in choices if choice is not None]
    )
    return matches_non_null | value.isNull() if None in choices else matches_non_null


def exact_text(field: StructField) -> Column:
    """Serialize a field so that two values are equal if and only if their strings are."""
    value = column(field.name)
    match field.dataType:
        case DoubleType() | FloatType():
            # Adding zero normalizes -0.0 to 0.0.
            return (value + 0.0).cast("string")
        case TimestampType():
            return F.unix_micros(value).cast("string")
        case BinaryType():
            return F.hex(value)
        case StructType() | ArrayType() | MapType():
            return F.to_json(value)
        case _:
            return value.cast("string")


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Hash the fields with SHA-256 so that wide rows can be compared without shuffling them."""
    serialized_fields = F.array(*[exact_text(field) for field in fields])
    return F.unhex(F.sha2(F.to_json(serialized_fields), 256))


def nulls_last_key(*cols: ColumnOrName) -> Column:
    """Build a sort key for ``min_by`` that orders by ``cols`` with nulls last."""
    sort_keys = [key for value in map(column, cols) for key in (value.isNull(), value)]
    return F.struct(*[key.alias(f"_{index}") for index, key in enumerate(sort_keys)])
