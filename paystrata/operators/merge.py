"""Idempotent writes: insert new keys, upsert by key and accumulate counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.skew import narrow_to
from paystrata.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from paystrata.sources.tables import Table, collect_partitions


def exclude_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which must have unique keys.

    Fields of a composite key may be null. Uses an outer join because Spark would push an anti join
    below a deduplication of ``rows``, shuffling every duplicate of a hot key to a single task.
    """
    join_key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    joined_df = rows.join(
        existing_df.select(join_key.alias("_taken")),
        join_key == F.col("_taken"),
        "left",
    )
    return joined_df.filter(F.isnull("_taken")).drop("_taken")


def insert_known_columns(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Insert rows with new keys, dropping columns and nested fields not in the table schema."""
    schema = table.schema()
    return table.insert(rows if schema is None else rows.to(schema), keys)


def unstored(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is absent from all partitions, since a key may recur on another day.

    Only the table's key columns are read, and they are not shuffled when the batch is small.
    """
    if not table.exists():
        return rows
    rows, row_count = materialize_with_count(rows)
    return exclude_keys(
        rows, narrow_to(table.read().select(*keys), rows, keys, row_count), keys
    )


@scratch_scope()
def insert_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Insert new keys (first write wins), creating the table if needed; return the insert count."""
    with table.sole_writer():
        return insert_known_columns(table, unstored(table, rows, keys), keys)


@scratch_scope()
def append_missing(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Resume an interrupted append of rows with unique keys; return the number of rows added.

    Rows already written can only be in the batch's partitions, so no other partitions are read.
    """
    if not (table.partition_by and table.exists()):
        return insert_new_rows(table, rows, keys)
    partition_values = collect_partitions(table.partition_by)
    rows, metrics = materialize_with_metrics(
        rows, count=F.count("*"), days=partition_values
    )
    existing_df = narrow_to(
        table.read(metrics["days"]).select(*keys), rows, keys, metrics["count"]
    )
    return table.append(exclude_keys(rows, existing_df, keys))


def append_missing_keyless(table: Table, rows: DataFrame, load_time_col: str) -> int:
    """Resume an interrupted append, like ``append_missing``, for rows without a key.

    All rows in a batch share one value of ``load_time_col``, which a retry must reuse.
    Duplicate rows are valid, so existing rows are subtracted with ``exceptAll``.
    """
    first_row = (
        rows.select(F.unix_micros(load_time_col)).first() if table.exists() else None
    )
    if first_row is None:
        return table.append(rows)
    existing_df = table.read().filter(
        F.col(load_time_col) == F.timestamp_micros(F.lit(first_row[0]))
    )
    return table.append(table.conform(rows).exceptAll(existing_df))


@scratch_scope()
def upsert(
    table: Table,
    rows: DataFrame,
    key: str,
    resolve_conflict: Callable[[Column, Column], Column] = lambda new, old: new,
) -> int:
    """Insert or update rows by unique key; return the number of rows inserted or updated.

    For an existing key, ``resolve_conflict`` takes the new and old rows as structs and returns the
    row to write, or null to skip the update. Only partitions that gain or lose a row are rewritten.
    """
    if not table.exists():
        return table.append(rows)
    partition_col = table.partition_by
    existing_df = table.read()
    rows, row_count = materialize_with_count(rows.to(table.schema()))
    joined_df = rows.select(key, F.struct("*").alias("new")).join(
        narrow_to(existing_df, rows, [key], row_count).select(
            key, F.struct("*").alias("old")
        ),
        key,
        "left",
    )
    new, old = F.col("new"), F.col("old")
    changes_df = joined_df.select(
        F.when(old.isNull(), new).otherwise(resolve_conflict(new, old)).alias("row"),
        F.coalesce(old, new)[partition_col].alias("old_day"),
    )
    changes_df, metrics = materialize_with_metrics(
        changes_df.filter(F.isnotnull("row")),
        count=F.count("*"),
        days=collect_partitions("old_day", F.col("row")[partition_col]),
    )
    if metrics["count"]:
        upserts_df = changes_df.select("row.*")
        unchanged_df = existing_df.filter(table.holds(metrics["days"])).join(
            upserts_df, key, "left_anti"
        )
        table.replace_partitions(unchanged_df.unionByName(upserts_df), metrics["days"])
    return metrics["count"]


@scratch_scope()
def add_counts(
    table: Table,
    counts_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    finalize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    *,
    replayed: bool = True,
) -> None:
    """Add one batch's counts to a summary table, exactly once.

    All non-key columns of ``counts_df`` are summed, and ``finalize`` adds any derived columns.
    Rewritten rows are tagged with ``_batch_id``, so a ``replayed`` batch is not applied twice.
    """
    counts_df, metrics = materialize_with_metrics(
        counts_df, days=collect_partitions(table.partition_by)
    )
    affected_partitions = metrics["days"]
    existing_df = table.read(affected_partitions)
    if replayed and not existing_df.filter(F.col("_batch_id") == batch_id).isEmpty():
        table.recover()
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in counts_df.columns if name not in keys
    ]
    previous_df = existing_df.select(
        *[F.col(field.name).cast(field.dataType) for field in counts_df.schema]
    )
    summary_df = finalize(
        previous_df.unionByName(counts_df).groupBy(*keys).agg(*sum_exprs)
    )
    table.replace_partitions(
        summary_df.withColumn("_batch_id", F.lit(batch_id)), affected_partitions
    )
