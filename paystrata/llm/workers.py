"""Helpers for running this package's Arrow and NumPy code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paystrata.sources.filesystem import StoragePath
from paystrata.sources.scratch import create_app_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

# Smaller inputs leave too little unused memory to be worth releasing.
_RELEASE_THRESHOLD_BYTES = 2**18

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_path = StoragePath(
        spark, f"{create_app_folder(spark, 'code')}/{_PACKAGE_DIR.name}-workers.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    with _ship_lock:
        if sc not in _shipped_contexts:
            sc.addPyFile(archive_path.uri())
            _shipped_contexts.add(sc)


@contextmanager
def working_memory(input_bytes: int) -> Iterator[None]:
    """Release a worker's unused memory to the operating system after the block completes.

    Workers outlive their tasks, so retained memory counts against the executor in later stages.
    Using the system allocator also lets Arrow and NumPy reuse each other's freed memory.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    yield
    if input_bytes >= _RELEASE_THRESHOLD_BYTES:
        pool.release_unused()


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``func`` as a vectorized Arrow UDF that processes each row once.

    The UDF is marked nondeterministic so Spark does not re-evaluate it for a filter on its result.
    """
    ship_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        with working_memory(values.get_total_buffer_size()):
            return func(values)

    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def apply_per_group(
    rows: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``key`` and apply any callable to each group. Groups must be bounded in size."""
    ship_package(rows.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        with working_memory(group.get_total_buffer_size()):
            return func(group)

    return rows.groupBy(key).applyInArrow(apply, schema)


def apply_per_group_in_batches(
    rows: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``apply_per_group``, but pass each group as an iterator of record batches."""
    ship_package(rows.sparkSession)

    def apply(batches: Batches) -> Batches:
        return func(batches)

    return rows.groupBy(key).applyInArrow(apply, schema)


def apply_per_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``apply_per_group``, but for two DataFrames cogrouped by ``key``."""
    ship_package(left.sparkSession)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return func(left_group, right_group)

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, schema)
