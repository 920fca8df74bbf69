"""Dead-letter classification and repair for invalid card messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paystrata.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    is_blank,
    parse_payload,
    parse_payload_with_errors,
)
from paystrata.functions.times import utc_date
from paystrata.layers.bronze import MESSAGE_KEY, build_bronze_swipes, flatten_envelope
from paystrata.schemas import SWIPE_PAYLOAD, with_fields

_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"

# Fields that producers are known to quote, read as strings.
_QUOTED_FIELDS_SCHEMA = with_fields(
    StructType(),
    amount=StringType(),
    fraud_score=StringType(),
    is_declined=StringType(),
)


def classify_messages(
    messages: DataFrame, schema: StructType = SWIPE_PAYLOAD
) -> DataFrame:
    """Build bronze rows with each message's ``raw_value`` and rejection ``reason``, if any.

    The reason is ``empty``, ``malformed`` (not a JSON object, or a field type mismatch) or
    ``missing_key``, whichever applies first.
    """
    payload = parse_payload_with_errors("value", schema)
    decoded = build_bronze_swipes(
        flatten_envelope(messages, payload, F.col("value").alias("raw_value"))
    )
    reason = (
        F.when(is_blank("raw_value"), "empty")
        .when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "malformed")
        .when(F.col("event_id").isNull(), "missing_key")
    )
    return decoded.withColumn("reason", reason).drop(CORRUPT_RECORD_COLUMN)


def split_dead_letters(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid bronze rows and dead letters; each goes to exactly one output."""
    valid_rows = classified.filter(F.col("reason").isNull()).drop("reason", "raw_value")
    dead_letters = classified.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY,
        "kafka_timestamp",
        "reason",
        "raw_value",
        utc_date("kafka_timestamp").alias("arrival_date"),
    )
    return valid_rows, dead_letters


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Recover bronze rows from malformed dead letters that are valid JSON objects.

    Quoted decimals and booleans are cast to their schema types; other type mismatches stay null.
    """
    malformed = dead_letters.filter(F.col("reason") == "malformed")
    repairable = flatten_envelope(
        malformed.withColumnRenamed("kafka_timestamp", "timestamp"),
        parse_payload("raw_value", SWIPE_PAYLOAD),
        parse_payload_with_errors("raw_value", _QUOTED_FIELDS_SCHEMA).alias("_quoted"),
    ).filter(F.col("_quoted")[CORRUPT_RECORD_COLUMN].isNull())

    def cast_quoted_field(name: str, pattern: str) -> Column:
        text = F.col("_quoted")[name]
        typed_value = text.try_cast(SWIPE_PAYLOAD[name].dataType)
        return F.coalesce(name, F.when(text.rlike(pattern), typed_value))

    repaired = repairable.withColumns(
        {
            "amount": cast_quoted_field("amount", _PLAIN_DECIMAL_PATTERN),
            "fraud_score": cast_quoted_field("fraud_score", _PLAIN_DECIMAL_PATTERN),
            "is_declined": cast_quoted_field("is_declined", r"^(true|false)\z"),
        }
    )
    return build_bronze_swipes(repaired.drop("_quoted"))
