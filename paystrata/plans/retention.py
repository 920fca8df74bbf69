"""Archive bronze rows that are past their retention period."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import fingerprint
from paystrata.functions.risk import MIN_TRANSFER
from paystrata.functions.text import trim_key
from paystrata.functions.times import is_before
from paystrata.layers import silver as rules
from paystrata.layers.bronze import INGESTED_AT
from paystrata.operators.merge import exclude_keys
from paystrata.operators.skew import join_preserving_locality
from paystrata.sources.lake import Lake, swipes_table, transfers_table
from paystrata.sources.scratch import materialize
from paystrata.sources.tables import Table, partition_value, list_partitions


def archive_expired(
    lake: Lake, archive_path: str, cutoff: str, min_amount: float = MIN_TRANSFER
) -> DataFrame:
    """Move rows ingested before ``cutoff`` to one table per feed under ``archive_path``.

    Valid rows whose keys are not yet in silver stay in bronze, so a lagging load loses no payments.
    Returns the before, archived, held and after row counts per ``channel`` and ``day``. Must not
    run concurrently with another bronze writer.
    """
    transfer_key = F.when(rules.meets_min_amount(min_amount), trim_key("txn_id"))
    swipe_key = F.when(rules.has_positive_amount(), F.col("event_id"))
    transfer_report = _archive_feed(
        lake, archive_path, cutoff, transfers_table, "txn_id", transfer_key
    )
    swipe_report = _archive_feed(
        lake, archive_path, cutoff, swipes_table, "event_id", swipe_key
    )
    upi, card = (F.lit(channel).alias("channel") for channel in ("UPI", "CARD"))
    return transfer_report.select(upi, "*").union(swipe_report.select(card, "*"))


def _archive_feed(
    lake: Lake,
    archive_path: str,
    cutoff: str,
    get_table: Callable[..., Table],
    key: str,
    key_expr: Column,
) -> DataFrame:
    """Archive one feed. ``key_expr`` is a bronze row's silver key, or null for an invalid row."""
    bronze, silver, archive = (
        get_table(lake.spark, path) for path in (lake.bronze, lake.silver, archive_path)
    )
    is_expired = is_before(INGESTED_AT, cutoff).eqNullSafe(True)
    df = bronze.read().withColumn("_key", F.when(is_expired, key_expr))
    pending_keys = df.select("_key").dropna().distinct()
    if silver.exists():
        pending_keys = exclude_keys(
            pending_keys, silver.read().select(F.col(key).alias("_key")), ["_key"]
        )
    partition_col = bronze.partition_by
    df = join_preserving_locality(
        df, pending_keys.withColumn("_held", F.lit(True)), ["_key"], partition_col
    )
    should_archive = is_expired & F.isnull("_held")

    counts = df.groupBy(partition_value(partition_col).alias("day")).agg(
        F.count("*").alias("rows_before"),
        F.count_if(should_archive).alias("rows_archived"),
        F.count("_held").alias("rows_held"),
        F.count_if(~should_archive).alias("rows_after"),
    )
    report = materialize(counts)
    partitions = list_partitions(report.filter(F.col("rows_archived") > 0), "day")
    df = df.filter(bronze.holds(partitions))

    # Write the archive first. Identical rows are always archived together, so a rerun after an
    # interruption can detect already archived rows by their content fingerprint.
    archive.widen(bronze.schema())
    new_df = archive.conform(df.filter(should_archive).drop("_key", "_held"))
    archived_df = archive.read(partitions)
    source_df = bronze.read(partitions)
    if not archived_df.isEmpty():
        row_hash = fingerprint(archive.schema()).alias("_content")
        archived_hashes = (
            archived_df.select(row_hash).distinct().withColumn("_known", F.lit(True))
        )
        new_df = join_preserving_locality(
            new_df.select("*", row_hash), archived_hashes, ["_content"], partition_col
        )
        new_df = new_df.filter(F.isnull("_known")).drop("_content", "_known")
    archive.fed_by(source_df).replace_partitions(
        archived_df.unionByName(new_df), partitions
    )
    bronze.fed_by(source_df).replace_partitions(
        df.filter(~should_archive).drop("_key", "_held"), partitions
    )
    return report
