"""Bronze layer: all raw records, including malformed ones and duplicates, with lineage metadata."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paystrata.functions.columns import column, fingerprint
from paystrata.functions.money import parse_amount
from paystrata.functions.payloads import parse_payload
from paystrata.functions.times import parse_event_time, utc_date
from paystrata.schemas import SWIPE_PAYLOAD

INGESTED_AT = "_ingestion_timestamp"
LINEAGE_COLUMNS = ["_source_file", INGESTED_AT, "_layer", "_pipeline"]

# Columns that uniquely identify a Kafka message and define its arrival order at the broker.
MESSAGE_KEY = ["partition", "offset"]
ARRIVAL_ORDER = ["kafka_timestamp", *MESSAGE_KEY]


def run_timestamp(now: datetime | Column | None) -> Column:
    """Return the audit timestamp: ``now`` if given, otherwise the query or micro-batch start."""
    return F.current_timestamp() if now is None else F.lit(now)


def add_bronze_metadata(
    rows: DataFrame, pipeline: str, now: datetime | Column | None = None
) -> DataFrame:
    """Add the ingestion timestamp, layer and pipeline columns."""
    return rows.withColumns(
        {
            INGESTED_AT: run_timestamp(now),
            "_layer": F.lit("bronze"),
            "_pipeline": F.lit(pipeline),
        }
    )


def build_bronze_transfers(
    records: DataFrame, schema: StructType, now: datetime | Column | None = None
) -> DataFrame:
    """Build bronze rows from transfer file records, casting the amount to match ``schema``."""
    if (amount_type := schema["amount"].dataType) != StringType():
        records = records.withColumn(
            "amount", parse_amount("amount").try_cast(amount_type)
        )
    return add_bronze_metadata(records, "upi_batch", now)


def get_source_schema(bronze_schema: StructType) -> StructType:
    """Return a bronze schema without the lineage columns added during ingestion."""
    return StructType(
        [field for field in bronze_schema if field.name not in LINEAGE_COLUMNS]
    )


def merge_stored_schema(
    payload_schema: StructType, bronze_schema: StructType | None
) -> StructType:
    """Extend a payload schema with fields that earlier runs added to the bronze swipes table."""
    reserved_names = (
        *payload_schema.names,
        *ARRIVAL_ORDER,
        *LINEAGE_COLUMNS,
        "event_date",
    )
    return StructType(
        [
            *payload_schema,
            *[
                field
                for field in bronze_schema or ()
                if field.name not in reserved_names
            ],
        ]
    )


def flatten_envelope(
    messages: DataFrame, payload: Column, *extra_cols: Column | str
) -> DataFrame:
    """Flatten ``payload`` into columns, followed by the Kafka metadata and ``extra_cols``."""
    # Use a generator so the JSON is parsed once. With a projection, Spark would inline the
    # parse expression into every downstream filter on a payload field.
    fields = F.inline(F.array(payload))
    return messages.select(
        fields, F.col("timestamp").alias("kafka_timestamp"), *MESSAGE_KEY, *extra_cols
    )


def build_bronze_swipes(flattened: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build bronze rows from flattened messages. Invalid event times yield a null time and date."""
    parsed = flattened.withColumn("event_time", parse_event_time("event_time"))
    return add_bronze_metadata(parsed, "cc_stream", now).withColumn(
        "event_date", utc_date("event_time")
    )


def decode_swipes(
    messages: DataFrame, schema: StructType = SWIPE_PAYLOAD, now: datetime | None = None
) -> DataFrame:
    """Decode each card message into one bronze row, even if it is malformed."""
    return build_bronze_swipes(
        flatten_envelope(messages, parse_payload("value", schema)), now
    )


def delivery_fingerprint(bronze: DataFrame) -> Column:
    """Hash all columns except the ingestion timestamp, so re-ingested rows match."""
    return fingerprint(field for field in bronze.schema if field.name != INGESTED_AT)


def deduplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze rows, keeping the earliest ingestion timestamp for each."""
    grouped = bronze.groupBy(
        *[column(name) for name in bronze.columns if name != INGESTED_AT]
    )
    deduplicated = grouped.agg(F.min(INGESTED_AT).alias(INGESTED_AT))
    return deduplicated.select(*map(column, bronze.columns))
