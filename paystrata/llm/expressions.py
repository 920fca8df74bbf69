"""Column expressions that process whole texts in near-linear time."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word delimited by ASCII whitespace.
NON_WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"

# A word delimited by any non-alphanumeric ASCII character. Listing the characters individually
# lets Java use a single lookup table, which is twice as fast as testing several ranges.
_NOT_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
ALPHANUMERIC_WORD = f"[^{_NOT_ALPHANUMERIC}]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A column referenced directly inside an array function may be re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct column from keyword arguments."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def typed_literal(value: object, schema: str) -> Column:
    """Convert a nested Python value to a typed column that the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return bind(values, scan)


def sha256_of_list(items: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a comma-joined string array."""
    return F.sha2(F.array_join(items, ","), 256)
