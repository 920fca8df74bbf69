"""Roll back transfer files, leaving the lake as if they had never been ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.risk import MIN_TRANSFER
from paystrata.functions.text import trim_key
from paystrata.layers.silver import TRIMMED_ID, refine_transfers, valid_transfers
from paystrata.operators.skew import join_lookup
from paystrata.plans.publish import update_gold
from paystrata.sources.lake import Lake
from paystrata.sources.scratch import materialize
from paystrata.sources.tables import Table, collect_partitions, list_partitions


def withdraw_files(
    lake: Lake, files: DataFrame, min_amount: float = MIN_TRANSFER
) -> DataFrame:
    """Delete the rows of each ``_source_file`` from bronze and propagate to silver and gold.

    A withdrawn transfer is replaced by another delivery of it, if one exists. Returns each stored
    ``txn_id`` with a valid record in the files, its ``old`` and ``new`` silver rows, and an
    ``outcome`` of ``kept``, ``replaced`` or ``removed``. Bronze is updated last, so a rerun
    completes an interrupted rollback and is a no-op after a completed one.
    """
    tables = lake.tables()
    bronze = tables["bronze_upi"]
    silver = tables["silver_upi"]
    file_flags = files.select(
        "_source_file", F.lit(True).alias("_withdrawn")
    ).distinct()
    flagged_df = join_lookup(bronze.read(), file_flags, ["_source_file"], "left")
    withdrawn_df = flagged_df.filter("_withdrawn")
    remaining_df = flagged_df.filter(F.isnull("_withdrawn")).to(bronze.schema())

    affected_keys = materialize(
        valid_transfers(withdrawn_df, min_amount).select(TRIMMED_ID).distinct()
    )
    candidates = join_lookup(
        remaining_df.withColumn(TRIMMED_ID, trim_key("txn_id")),
        affected_keys,
        [TRIMMED_ID],
    )
    with silver.sole_writer():
        rebuilt_df = refine_transfers(candidates, min_amount).to(silver.schema())
        outcomes = _replace_rows(silver, affected_keys.toDF("txn_id"), rebuilt_df)
    for name in ("gold_upi_daily", "gold_channel_daily"):
        if tables[name].exists():
            update_gold(lake.spark, lake.silver, lake.gold, name)
    partitions = list_partitions(withdrawn_df, bronze.partition_by)
    bronze.replace_partitions(remaining_df.filter(bronze.holds(partitions)), partitions)
    return outcomes


def _replace_rows(
    silver: Table, affected_keys: DataFrame, rebuilt_df: DataFrame
) -> DataFrame:
    existing_df = silver.read().select("txn_id", F.struct("*").alias("old"))
    existing_df = join_lookup(existing_df, affected_keys, ["txn_id"])
    joined_df = existing_df.join(
        rebuilt_df.select("txn_id", F.struct("*").alias("new")), "txn_id", "left"
    )
    old, new = (F.col(name).dropFields("_silver_timestamp") for name in ("old", "new"))
    outcome = (
        F.when(F.isnull("new"), "removed")
        .when(old == new, "kept")
        .otherwise("replaced")
    )
    outcomes = materialize(joined_df.withColumn("outcome", outcome))

    changes = outcomes.filter(F.col("outcome") != "kept")
    partition_col = silver.partition_by
    partitions = changes.agg(
        collect_partitions(old[partition_col], F.coalesce(new, old)[partition_col])
    ).first()[0]
    unchanged_df = silver.read(partitions).join(changes, "txn_id", "left_anti")
    replacements = changes.filter(F.isnotnull("new")).select("new.*")
    silver.replace_partitions(unchanged_df.unionByName(replacements), partitions)
    return outcomes
