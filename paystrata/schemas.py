"""Schemas for the two payment feeds."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _make_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields retyped if present, or else appended."""
    return _make_struct(**{field.name: field.dataType for field in schema} | fields)


def fields_through(schema: StructType, last_field: str) -> StructType:
    """Return the fields of ``schema`` up to and including ``last_field``."""
    return schema[: schema.names.index(last_field) + 1]


def amount_as_text(schema: StructType) -> StructType:
    """Retype ``amount`` as a string for parsing, since senders write it as a number or a string."""
    return with_fields(schema, amount=_TEXT)


# The known fields of a UPI transfer record. Files may contain additional fields.
TRANSFER_RECORD = _make_struct(
    txn_id=_TEXT,
    amount=DoubleType(),
    status=_TEXT,
    category=_TEXT,
    sender_bank=_TEXT,
    receiver_bank=_TEXT,
    timestamp=_TEXT,
    batch_date=_TEXT,
    sender_vpa=_TEXT,
    receiver_vpa=_TEXT,
    device_id=_TEXT,
    note=_TEXT,
)

# The 22 fields of a card swipe message, in the feed's order.
SWIPE_PAYLOAD = _make_struct(
    event_id=_TEXT,
    event_time=_TEXT,
    card_token=_TEXT,
    card_type=_TEXT,
    last_four=_TEXT,
    cardholder_name=_TEXT,
    merchant_name=_TEXT,
    merchant_id=_TEXT,
    mcc=_TEXT,
    mcc_description=_TEXT,
    amount=DoubleType(),
    currency=_TEXT,
    terminal_id=_TEXT,
    pos_entry_mode=_TEXT,
    country=_TEXT,
    city=_TEXT,
    zip_code=_TEXT,
    approval_code=_TEXT,
    response_code=_TEXT,
    is_declined=BooleanType(),
    fraud_score=DoubleType(),
    network_latency_ms=IntegerType(),
)

# The row schema of Spark's Kafka source.
MESSAGE_ENVELOPE = _make_struct(
    key=BinaryType(),
    value=BinaryType(),
    topic=_TEXT,
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)

# Swipe columns that contain cardholder PII and must not be exported from the lake.
PERSONAL_COLUMNS = ("card_token", "cardholder_name", "last_four")
