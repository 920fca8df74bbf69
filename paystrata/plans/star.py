"""Star schema for dashboards: a swipe fact table with card and merchant dimensions, PII masked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.layers.silver import mask_swipes
from paystrata.operators.ordered import OrderSpec, aggregate_earlier, ordered_scan
from paystrata.operators.skew import join_lookup
from paystrata.quality.checks import (
    NotNull,
    ForeignKey,
    Unique,
    check_tables,
    require_passed,
)
from paystrata.reports.merchants import history
from paystrata.sources.lake import open_table
from paystrata.sources.scratch import materialize, scratch_scope
from paystrata.sources.tables import Table

_PARTITION_COLUMNS = {
    "fact_swipes": "event_date",
    "dim_cards": None,
    "dim_merchants": None,
}
_MEASURES = ("currency", "amount_usd", "txn_status", "fraud_tier")
_FACT_COLUMNS = (
    "event_id",
    "event_time",
    "event_date",
    "card_key",
    "merchant_id",
    *_MEASURES,
)

STAR_RULES = (
    NotNull("dim_cards", "card_key"),
    Unique("dim_cards", "card_key"),
    NotNull("dim_merchants", "merchant_key"),
    Unique("dim_merchants", "merchant_key"),
    ForeignKey("fact_swipes", "card_key", "dim_cards", "card_key"),
    ForeignKey("fact_swipes", "merchant_key", "dim_merchants", "merchant_key"),
)


def star_tables(spark: SparkSession, gold_path: str) -> dict[str, Table]:
    return {
        name: open_table(spark, f"{gold_path}/{name}", date_col)
        for name, date_col in _PARTITION_COLUMNS.items()
    }


@scratch_scope()
def publish_star(
    swipes: DataFrame, categories: DataFrame, gold_path: str, salt: str
) -> None:
    """Overwrite and validate the star schema. Facts reference merchants as of their event time."""
    tables = star_tables(swipes.sparkSession, gold_path)
    swipes = materialize(
        mask_swipes(swipes, salt).select(*_FACT_COLUMNS, "merchant_name", "mcc", "city")
    )

    by_card = swipes.filter(F.isnotnull("card_key")).groupBy("card_key")
    tables["dim_cards"].overwrite(
        by_card.agg(F.min("event_time").alias("card_first_seen"))
    )

    versions = join_lookup(
        history(swipes), categories.select("mcc", "sector"), ["mcc"], "left"
    )
    merchants = versions.fillna({"sector": "UNKNOWN"})
    # Materialize the surrogate keys so that a later retry cannot generate different ones.
    merchants = materialize(
        merchants.withColumn("merchant_key", F.monotonically_increasing_id())
    )
    tables["dim_merchants"].overwrite(merchants)

    tables["fact_swipes"].overwrite(
        _with_merchant_keys(swipes.select(*_FACT_COLUMNS), merchants)
    )
    require_passed(
        check_tables({name: table.read() for name, table in tables.items()}, STAR_RULES)
    )


def _with_merchant_keys(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``merchant_key`` by as-of join, using a running maximum to avoid per-version fan-out."""
    has_join_keys = F.isnotnull("merchant_id") & F.isnotnull("event_time")
    version_struct = F.struct("version", "merchant_key").alias("begins")
    version_starts = versions.select(
        "merchant_id", F.col("valid_from").alias("event_time"), version_struct
    )
    events = facts.filter(has_join_keys).unionByName(
        version_starts, allowMissingColumns=True
    )
    scanned_df = ordered_scan(
        events.withColumn("at", F.unix_micros("event_time")),
        OrderSpec(["merchant_id"], "at"),
        current=aggregate_earlier(F.max, "begins", by=0),
    )
    joined_df = scanned_df.filter(F.isnull("begins")).select(
        *facts.columns, "current.merchant_key"
    )
    return joined_df.unionByName(facts.filter(~has_join_keys), allowMissingColumns=True)


def read_star(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return the fact table left-joined to the card and versioned merchant dimensions."""
    facts, cards, merchants = (
        table.read() for table in star_tables(spark, gold_path).values()
    )
    with_cards = join_lookup(facts, cards, ["card_key"], "left")
    return join_lookup(
        with_cards, merchants.drop("merchant_id"), ["merchant_key"], "left"
    )
