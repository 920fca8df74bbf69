"""Small-file compaction for tables with frequent appends. Stop the table's writer first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.layers.bronze import INGESTED_AT, delivery_fingerprint
from paystrata.sources.scratch import materialize
from paystrata.sources.tables import SMALL_FILE_BYTES, Table, list_partitions


def _filter_fragmented(file_stats: DataFrame) -> DataFrame:
    return file_stats.filter(F.col("small_files") > 1)


def _report(table: Table, stats_before: DataFrame) -> DataFrame:
    def label_counts(file_stats: DataFrame, suffix: str) -> DataFrame:
        renames = {"row_count": f"rows_{suffix}", "file_count": f"files_{suffix}"}
        return file_stats.drop("small_files").withColumnsRenamed(renames)

    stats_after = label_counts(table.files(), "after")
    stats = label_counts(stats_before, "before").unionByName(
        stats_after, allowMissingColumns=True
    )
    aggregations = [F.max(name).alias(name) for name in stats.columns[1:]]
    return materialize(stats.groupBy(table.partition_by).agg(*aggregations))


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite partitions with multiple small files; report row and file counts before and after."""
    stats_before = materialize(table.files(small_file_bytes))
    partitions = list_partitions(_filter_fragmented(stats_before), table.partition_by)
    table.replace_partitions(table.read(partitions), partitions)
    return _report(table, stats_before)


def compact_reloads(
    table: Table, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact a bronze table and drop rows that an earlier run already loaded from the same file.

    Duplicates within one run and records resent in another file are separate deliveries, so they
    are kept.
    """
    partition_col = table.partition_by
    stats_before = materialize(table.files(small_file_bytes))
    rows = table.read()
    rows = rows.withColumn("_delivery", delivery_fingerprint(rows))
    # Deduplicate first so the window sees at most one row per delivery and run.
    loads = rows.select("_delivery", INGESTED_AT, partition_col).distinct()
    is_reload = F.col(INGESTED_AT) > F.min(INGESTED_AT).over(
        Window.partitionBy("_delivery")
    )
    reloads = materialize(loads.withColumn("is_reload", is_reload).filter("is_reload"))
    affected = (
        _filter_fragmented(stats_before)
        .select(partition_col)
        .union(reloads.select(partition_col))
    )
    partitions = list_partitions(affected, partition_col)
    deduplicated = rows.filter(table.holds(partitions)).join(
        reloads, ["_delivery", INGESTED_AT], "left_anti"
    )
    table.replace_partitions(deduplicated.drop("_delivery"), partitions)
    return _report(table, stats_before)
