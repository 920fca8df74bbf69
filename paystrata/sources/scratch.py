"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and has
accurate size statistics, which Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paystrata.sources.filesystem import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[StoragePath] | None] = ContextVar(
    "scratch", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> StoragePath:
    path = (
        f"{_get_shared_folder(spark).rstrip('/')}/paystrata-{label}-{uuid.uuid4().hex}"
    )
    folder = StoragePath(spark, path)
    folder.make_folder()
    folder.discard_at_exit()
    return folder


def create_app_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _create_folder(spark, label).location


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the scope or the application exits."""
    folder = _create_folder(spark, label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function when it exits.

    DataFrames must not escape the scope, because their backing files may be deleted.
    """
    tracked_folders: list[StoragePath] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch folder and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a numeric column, to enable partition pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_materialized(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a result of ``materialize`` in another session."""
    folder = unquote(materialized_df.inputFiles()[0].rpartition("/")[0])
    return spark.read.schema(materialized_df.schema).parquet(folder)


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``metrics`` on the next write, without an extra pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    rows, observation = observed(rows, **metrics)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized_df, metrics["count"]
