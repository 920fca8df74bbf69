"""Bronze-to-silver loads. Jobs are insert-only unless documented otherwise."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.columns import column, nulls_last_key
from paystrata.functions.risk import FRAUD_THRESHOLD, MIN_TRANSFER, was_declined
from paystrata.functions.text import trim_key
from paystrata.layers import silver as rules
from paystrata.layers.bronze import INGESTED_AT, MESSAGE_KEY, deduplicate_deliveries
from paystrata.layers.dead_letters import repair_dead_letters
from paystrata.operators.merge import (
    insert_known_columns,
    insert_new_rows,
    unstored,
    upsert,
    exclude_keys,
)
from paystrata.operators.skew import hot_key_rows, narrow_to, split_by_hash
from paystrata.sources.lake import (
    dead_letter_table,
    open_table,
    swipes_table,
    transfers_table,
)
from paystrata.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from paystrata.sources.tables import Table, list_partitions

log = logging.getLogger(__name__)

_FIRST_INGESTED_AT = "first_ingested_at"

_Refine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Feed:
    """A feed's silver load configuration. ``offered`` derives the ``key`` from a bronze row.

    ``refine`` applies ``valid``, deduplicates to each key's first delivery, and applies ``finish``.
    """

    key: str
    offered: Column
    valid: _Refine
    finish: _Refine
    refine: _Refine


def _filter_ingested_since(bronze: DataFrame, since_micros: int) -> DataFrame:
    return bronze.filter(F.col(INGESTED_AT) >= F.timestamp_micros(F.lit(since_micros)))


@scratch_scope()
def _load(table: Table, bronze: DataFrame, feed: _Feed) -> int:
    """Insert rows for the keys missing from the table and return the number inserted.

    Every run scans all of bronze to pick up late-arriving rows and relaxed filters, but nearly all
    of it is already loaded. So only the key and ingestion time of each valid delivery are compared
    first. Full rows are then read and shuffled only from the earliest load containing a new key
    onward. Concurrent loads are serialized.
    """
    key = feed.key
    source_keys = feed.valid(bronze).select(feed.offered.alias(key), INGESTED_AT)
    with table.sole_writer():
        if not table.exists():
            target, rows = _prepare_silver_load(table, bronze, feed, bronze.count())
            count = target.append(rows)
        else:
            first_seen = source_keys.groupBy(key).agg(
                F.min(F.unix_micros(INGESTED_AT)).alias("since")
            )
            new_keys, metrics = materialize_with_metrics(
                exclude_keys(first_seen, table.read(), [key]),
                count=F.count("*"),
                since=F.min("since"),
            )
            if count := metrics["count"]:
                recent = _filter_ingested_since(bronze, metrics["since"])
                insert_known_columns(
                    *_prepare_silver_load(
                        table, recent, feed, count, new_keys.select(key)
                    ),
                    [key],
                )
    log.info("inserted %d rows into %s", count, table.path)
    return count


def _prepare_silver_load(
    table: Table,
    bronze: DataFrame,
    feed: _Feed,
    count: int,
    new: DataFrame | None = None,
) -> tuple[Table, DataFrame]:
    """Return the target table and about ``count`` silver rows, limited to ``new`` keys if given.

    In a large load, most keys occur once and are not yet in the table. These are identified by
    hash, so only the deliveries of the remaining keys are shuffled for deduplication.
    """

    def refine_new_rows(rows: DataFrame) -> DataFrame:
        return (
            feed.refine(rows) if new is None else feed.refine(rows).join(new, feed.key)
        )

    if count < hot_key_rows(table.spark):
        return table, refine_new_rows(bronze)
    hash_col = F.xxhash64(feed.offered.cast("string"))
    hashes = feed.valid(bronze).select(hash_col.alias("hash"))
    if new is not None:
        hashes = hashes.union(
            table.read().select(F.xxhash64(F.col(feed.key).cast("string")))
        )
    duplicate_hashes = (
        hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    possible_duplicates, unique_rows = split_by_hash(
        bronze, hash_col, duplicate_hashes, count
    )
    target = table.fed_by(bronze)
    deduplicated = refine_new_rows(possible_duplicates)
    if not target.gathers_days:
        deduplicated = deduplicated.hint("rebalance", table.partition_by)
    return target, feed.finish(feed.valid(unique_rows)).unionByName(deduplicated)


def _load_increment(table: Table, key: str, bronze: Table, refine: _Refine) -> int:
    """Insert new keys like ``_load``, reading only bronze rows added since the last bookmark."""
    with bronze.new_rows(
        table.control_file("bronze_bookmark.json"), INGESTED_AT
    ) as recent:
        count = insert_new_rows(table, refine(recent), [key])
    log.info("inserted %d rows into %s", count, table.path)
    return count


def load_transfers(
    bronze: DataFrame,
    silver: str,
    min_amount: float = MIN_TRANSFER,
    now: datetime | None = None,
) -> int:
    """Refine bronze transfers, insert the new ones into silver and return the number inserted."""
    feed = _Feed(
        key="txn_id",
        offered=trim_key("txn_id"),
        valid=partial(rules.valid_transfers, min_amount=min_amount),
        finish=partial(rules.clean_transfers, now=now),
        refine=partial(rules.refine_transfers, min_amount=min_amount, now=now),
    )
    return _load(transfers_table(bronze.sparkSession, silver), bronze, feed)


def load_swipes(
    bronze: DataFrame,
    silver: str,
    threshold: float = FRAUD_THRESHOLD,
    now: datetime | None = None,
) -> int:
    """Refine bronze swipes, insert the new ones into silver and return the number inserted."""
    feed = _Feed(
        key="event_id",
        offered=F.col("event_id"),
        valid=rules.valid_swipes,
        finish=partial(rules.finish_swipes, threshold=threshold, now=now),
        refine=partial(rules.refine_swipes, threshold=threshold, now=now),
    )
    return _load(swipes_table(bronze.sparkSession, silver), bronze, feed)


def refine_transfer_table(
    spark: SparkSession,
    bronze: str,
    silver: str,
    min_amount: float = MIN_TRANSFER,
    *,
    incremental: bool = False,
) -> int:
    """Load transfers into silver from the full bronze table or, if ``incremental``, its new rows.

    Run a full load after lowering ``min_amount`` or backfilling with an old ingestion time.
    """
    source = transfers_table(spark, bronze)
    if not incremental:
        return load_transfers(source.read(), silver, min_amount)
    refine = partial(rules.refine_transfers, min_amount=min_amount)
    return _load_increment(transfers_table(spark, silver), "txn_id", source, refine)


def refine_swipe_table(
    spark: SparkSession,
    bronze: str,
    silver: str,
    threshold: float = FRAUD_THRESHOLD,
    *,
    incremental: bool = False,
) -> int:
    """Load swipes into silver from the full bronze table or, if ``incremental``, its new rows."""
    source = swipes_table(spark, bronze)
    if not incremental:
        return load_swipes(source.read(), silver, threshold)
    refine = partial(rules.refine_swipes, threshold=threshold)
    return _load_increment(swipes_table(spark, silver), "event_id", source, refine)


def rescore_swipes(
    spark: SparkSession, silver: str, first_day: date, last_day: date, threshold: float
) -> list[str]:
    """Apply a new fraud threshold to the swipes in a date range; return the rewritten partitions."""
    table = swipes_table(spark, silver)
    date_range = [
        str(first_day + timedelta(n)) for n in range((last_day - first_day).days + 1)
    ]
    partitions = list_partitions(table.read(date_range), table.partition_by)
    table.replace_partitions(
        rules.score_swipes(table.read(partitions), was_declined(), threshold),
        partitions,
    )
    return partitions


def replay_dead_letters(
    spark: SparkSession, bronze: str, silver: str, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Insert repairable dead letters into silver and return the outcome of every message."""
    dead_letters = dead_letter_table(spark, bronze).read()
    table = swipes_table(spark, silver)
    repaired = materialize(
        repair_dead_letters(dead_letters).withColumn("_message", F.struct(*MESSAGE_KEY))
    )
    with table.sole_writer():
        new_rows = materialize(
            unstored(table, rules.refine_swipes(repaired, threshold), ["event_id"])
        )
        insert_known_columns(table, new_rows.drop("_message"), ["event_id"])

    is_valid = (
        rules.has_business_key("event_id") & rules.has_positive_amount()
    ).eqNullSafe(True)
    report_cols = ("event_id", "amount_usd", "txn_status")
    outcome = (
        F.when(F.isnull("is_valid"), "unrepairable")
        .when(~F.col("is_valid"), "invalid")
        .when(F.isnull("event_id"), "duplicate")
        .otherwise("inserted")
    )
    return (
        dead_letters.join(
            repaired.select(*MESSAGE_KEY, is_valid.alias("is_valid")),
            MESSAGE_KEY,
            "left",
        )
        .join(new_rows.select("_message.*", *report_cols), MESSAGE_KEY, "left")
        .select(*MESSAGE_KEY, "reason", outcome.alias("outcome"), *report_cols)
    )


def current_transfers_table(spark: SparkSession, silver: str) -> Table:
    return open_table(spark, f"{silver}/upi_current", "batch_date")


@scratch_scope()
def update_current_transfers(
    bronze: DataFrame,
    silver: str,
    load_filter: Column,
    min_amount: float = MIN_TRANSFER,
) -> int:
    """Upsert each transfer's latest delivery and return the number of rows written.

    ``load_filter`` selects the bronze loads to apply by ingestion time. Loads are idempotent and
    can be applied in any order. The rest of ``bronze`` is used to detect reloaded files, which
    must not restore a stale status.
    """
    files, count = materialize_with_count(
        bronze.filter(load_filter).select("_source_file").distinct()
    )
    history = narrow_to(bronze, files, ["_source_file"], count)
    updates = rules.valid_transfers(
        deduplicate_deliveries(history).filter(load_filter), min_amount
    )
    newest_first = nulls_last_key(
        -F.unix_micros(INGESTED_AT), *rules.transfer_tiebreakers(updates)
    )
    latest = updates.groupBy(rules.TRIMMED_ID).agg(
        F.min_by(F.struct(*map(column, updates.columns)), newest_first).alias("row"),
        F.min(INGESTED_AT).alias(_FIRST_INGESTED_AT),
    )
    rows = rules.clean_transfers(latest.select("row.*", _FIRST_INGESTED_AT))
    return upsert(
        current_transfers_table(bronze.sparkSession, silver),
        rows,
        "txn_id",
        _resolve_upsert,
    )


def _resolve_upsert(new: Column, old: Column) -> Column:
    """Return the merged row if ``new`` has a later delivery or an earlier first one, else null."""
    earliest = F.least(new[_FIRST_INGESTED_AT], old[_FIRST_INGESTED_AT])
    row = F.when(new[INGESTED_AT] > old[INGESTED_AT], new)
    return row.when(earliest < old[_FIRST_INGESTED_AT], old).withField(
        _FIRST_INGESTED_AT, earliest
    )
