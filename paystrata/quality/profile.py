"""Column profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paystrata.functions.columns import exact_text


def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts for each column.

    String columns also get counts of blank and padded values and a maximum length. The table is
    scanned once and aggregated to a count per column and value, so the string checks run once per
    distinct value.
    """
    fields = rows.schema.fields
    unpivoted = rows.select(F.posexplode(F.array(*map(exact_text, fields))), F.lit(1))
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholders = rows.sparkSession.range(0, len(fields), 1, 1).select(
        "id", F.lit(None), F.lit(0)
    )
    by_value = (
        unpivoted.toDF("place", "value", "cells")
        .union(placeholders)
        .groupBy("place", "value")
    )
    value_counts = by_value.agg(F.sum("cells").alias("cells"))

    value, trimmed = F.col("value"), F.trim("value")
    is_string = F.lit([isinstance(field.dataType, StringType) for field in fields])[
        F.col("place")
    ]

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cells")).otherwise(0))

    profile = value_counts.groupBy("place").agg(
        F.lit(table_name).alias("table_name"),
        F.lit(rows.columns)[F.col("place")].alias("column_name"),
        F.sum("cells").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.when(is_string, count_where(trimmed == "")).alias("blank_count"),
        F.when(is_string, count_where((trimmed != "") & (trimmed != value))).alias(
            "padded_count"
        ),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    )
    return profile.drop("place")
