"""Normalization and hashing of identifiers and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName

_INT32_MIN = -(2**31)


def trim_key(key: ColumnOrName) -> Column:
    """Trim ASCII spaces from a business key, preserving case, tabs and non-breaking spaces."""
    return F.trim(key)


def normalize_code(code: ColumnOrName) -> Column:
    """Trim ASCII spaces from a status, category, bank or card code and convert it to uppercase."""
    return F.upper(F.trim(code))


def txn_hash(key: ColumnOrName) -> Column:
    """Return the absolute 32-bit Murmur3 hash of a key as a string.

    Hashes can collide, so do not use the result as a unique key. The minimum 32-bit integer keeps
    its sign because its absolute value would overflow.
    """
    signed_hash = F.hash(key)
    return (
        F.when(signed_hash == _INT32_MIN, signed_hash)
        .otherwise(F.abs(signed_hash))
        .cast("string")
    )


def pseudonymize(value: ColumnOrName, salt: str) -> Column:
    """Mask a value with salted SHA-256, keeping equal values joinable and preserving nulls."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), value), 256)


def extract_file_name(uri: ColumnOrName) -> Column:
    """Return the percent-decoded last segment of a file URI."""
    name = F.substring_index(uri, "/", -1)
    # Escape "+", which is literal in a path but which ``url_decode`` would decode as a space.
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
