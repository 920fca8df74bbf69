"""Field profiling for JSON objects with an unknown schema."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.payloads import infer_field_types
from paystrata.sources.scratch import materialize_with_metrics


def aggregate_fields(
    json_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Partially aggregate ``measures`` by keys, ``field_path`` and ``json_type`` of JSON ``text``.

    The input is read once. Each iteration aggregates one nesting level and passes only its nested
    objects to the next. Arrays are not traversed.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    json_df = json_df.withColumn("parent", F.lit(None).cast("string"))
    level_dfs = []
    while True:
        fields = json_df.select(
            *keys, *measures, "parent", F.inline(infer_field_types("text"))
        )
        field_path = F.concat_ws(".", "parent", "name").alias("field_path")
        field_stats = fields.groupBy(*keys, field_path, "json_type", "nested").agg(
            *agg_exprs
        )
        level_df, metrics = materialize_with_metrics(
            field_stats, nested=F.count("nested")
        )
        level_dfs.append(level_df.drop("nested"))
        if not metrics["nested"]:
            return reduce(DataFrame.union, level_dfs)
        renames = {"field_path": "parent", "nested": "text"}
        json_df = level_df.filter(F.isnotnull("nested")).withColumnsRenamed(renames)
