"""Silver layer: cleaned, flagged payments, deduplicated to the first valid record per key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from paystrata.functions import risk
from paystrata.functions.columns import ColumnOrName, column, exact_text
from paystrata.functions.money import parse_amount, round_amount
from paystrata.functions.text import trim_key, normalize_code, pseudonymize, txn_hash
from paystrata.functions.times import parse_event_time
from paystrata.layers.bronze import ARRIVAL_ORDER, INGESTED_AT, run_timestamp
from paystrata.operators.ranking import dedupe_by_key
from paystrata.schemas import PERSONAL_COLUMNS, TRANSFER_RECORD

# Code columns to normalize and raw columns to drop, per feed.
TRANSFER_CODES = ("status", "category", "sender_bank", "receiver_bank")
TRANSFER_RAW_COLUMNS = ("_source_file", "timestamp", "amount")
SWIPE_CODES = ("card_type", "pos_entry_mode")
SWIPE_RAW_COLUMNS = ("amount", "is_declined", "partition", "offset", "kafka_timestamp")

TRIMMED_ID = "_trimmed_id"
_PARSED_TIME = "_parsed_time"


def has_business_key(key: str) -> Column:
    """Check that the business key is not null. Blank keys are accepted."""
    return F.col(key).isNotNull()


def meets_min_amount(min_amount: float = risk.MIN_TRANSFER) -> Column:
    """Check that a transfer's unrounded amount is at least ``min_amount``."""
    return parse_amount("amount") >= min_amount


def has_positive_amount() -> Column:
    """Check that a swipe's unrounded amount is positive."""
    return parse_amount("amount") > 0


def valid_transfers(
    bronze: DataFrame, min_amount: float = risk.MIN_TRANSFER
) -> DataFrame:
    """Filter bronze transfers to valid records and parse ``amount`` as a number.

    The trimmed ID and parsed timestamp go in new columns, since the raw values are tiebreakers.
    """
    return bronze.filter(
        has_business_key("txn_id") & meets_min_amount(min_amount)
    ).withColumns(
        {
            "amount": parse_amount("amount"),
            TRIMMED_ID: trim_key("txn_id"),
            _PARSED_TIME: parse_event_time("timestamp"),
        }
    )


def valid_swipes(bronze: DataFrame) -> DataFrame:
    """Filter bronze swipes to records with an event ID and a positive amount."""
    return bronze.filter(has_business_key("event_id") & has_positive_amount())


def add_silver_metadata(rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set the silver metadata columns, preserving the ingestion time and source feed."""
    return rows.withColumns(
        {"_layer": F.lit("silver"), "_silver_timestamp": run_timestamp(now)}
    )


def transfer_tiebreakers(deliveries: DataFrame) -> list[Column]:
    """Return sort keys for valid duplicates ingested together: event time, then raw values."""
    known_cols = [
        _PARSED_TIME,
        *[name for name in TRANSFER_RECORD.names if name in deliveries.columns],
    ]
    extra_cols = [
        (
            column(field.name)
            if isinstance(field.dataType, AtomicType)
            else exact_text(field)
        )
        for field in deliveries.schema
        if field.name not in (*known_cols, TRIMMED_ID, INGESTED_AT)
    ]
    return [*map(column, known_cols), *extra_cols]


def clean_transfers(deliveries: DataFrame, now: datetime | None = None) -> DataFrame:
    """Transform the output of ``valid_transfers`` to the silver schema."""
    cleaned = deliveries.withColumns(
        {
            "txn_id": F.col(TRIMMED_ID),
            **{code: normalize_code(code) for code in TRANSFER_CODES},
            "batch_date": F.col("batch_date").cast("string"),
            "amount_inr": round_amount("amount"),
            "event_timestamp": F.col(_PARSED_TIME),
        }
    )
    flagged = cleaned.withColumns(
        {
            "is_failed": risk.is_failed("status"),
            "is_large_txn": risk.is_large_txn("amount_inr"),
            "txn_hash": txn_hash("txn_id"),
        }
    )
    return add_silver_metadata(
        flagged.drop(*TRANSFER_RAW_COLUMNS, TRIMMED_ID, _PARSED_TIME), now
    )


def refine_transfers(
    bronze: DataFrame,
    min_amount: float = risk.MIN_TRANSFER,
    now: datetime | None = None,
) -> DataFrame:
    """Validate, deduplicate and clean bronze transfers. Unknown columns pass through."""
    valid_df = valid_transfers(bronze, min_amount)
    order_by = [
        INGESTED_AT,
        *[col.asc_nulls_last() for col in transfer_tiebreakers(valid_df)],
    ]
    return clean_transfers(dedupe_by_key(valid_df, TRIMMED_ID, order_by), now)


def score_swipes(
    swipes: DataFrame, declined: ColumnOrName, threshold: float
) -> DataFrame:
    """Set ``is_fraud_flagged`` and ``fraud_tier`` for the given fraud threshold."""
    return swipes.withColumns(
        {
            "is_fraud_flagged": risk.is_fraud_flagged(
                "fraud_score", declined, threshold
            ),
            "fraud_tier": risk.fraud_tier("fraud_score", threshold),
        }
    )


def clean_swipes(
    deliveries: DataFrame, threshold: float = risk.FRAUD_THRESHOLD
) -> DataFrame:
    """Normalize codes, round amounts and add risk flags, keeping the raw columns.

    Despite its name, ``amount_usd`` is in the swipe's own ``currency``; no conversion is applied.
    """
    normalized_codes = {code: normalize_code(code) for code in SWIPE_CODES}
    cleaned = deliveries.withColumns(
        {**normalized_codes, "amount_usd": round_amount("amount")}
    )
    scored = score_swipes(cleaned, "is_declined", threshold)
    return scored.withColumn("txn_status", risk.txn_status("is_declined"))


def finish_swipes(
    deduped_df: DataFrame,
    threshold: float = risk.FRAUD_THRESHOLD,
    now: datetime | None = None,
) -> DataFrame:
    """Transform valid, deduplicated swipes to the silver schema."""
    return add_silver_metadata(
        clean_swipes(deduped_df, threshold).drop(*SWIPE_RAW_COLUMNS), now
    )


def refine_swipes(
    bronze: DataFrame,
    threshold: float = risk.FRAUD_THRESHOLD,
    now: datetime | None = None,
) -> DataFrame:
    """Validate, deduplicate and clean bronze swipes. Unknown columns pass through."""
    deduped_df = dedupe_by_key(valid_swipes(bronze), "event_id", ARRIVAL_ORDER)
    return finish_swipes(deduped_df, threshold, now)


def mask_swipes(swipes: DataFrame, salt: str) -> DataFrame:
    """Drop PII from silver swipes and add a pseudonymous ``card_key`` to link each card's rows."""
    if not salt:
        raise ValueError("without a salt, anyone holding a token could find its swipes")
    return swipes.withColumn("card_key", pseudonymize("card_token", salt)).drop(
        *PERSONAL_COLUMNS
    )
