"""Path-based lake tables, partitioned by day and written by one job at a time."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StructField,
    StructType,
)

from paystrata.functions.columns import ColumnOrName, column, is_one_of
from paystrata.sources.changes import ChangedDays
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.locks import exclusive

# Well below the file size that compaction produces, so no partition is compacted repeatedly.
SMALL_FILE_BYTES = 8 * 2**20

# Minimum average rows per output file for stored rows to be copied without a shuffle.
FILE_ROWS_SETTING = "spark.paystrata.fileRows"
DEFAULT_FILE_ROWS = 10_000

# Stored 64-bit integers cannot be read as doubles, but can be read losslessly as this type.
_WIDE_DECIMAL = DecimalType(38, 18)

# (incoming, stored) type pairs where the incoming type can be upcast to the stored type.
_WIDENINGS = {
    ("int", "bigint"),
    ("int", "double"),
    ("bigint", "double"),
    ("float", "double"),
}
_WIDENINGS |= {
    (type_name, _WIDE_DECIMAL.simpleString())
    for type_name in ("int", "bigint", "double")
}

# Maps (stored, incoming) type pairs to a common type that requires no file rewrites.
_COMMON_TYPES = {
    ("int", "bigint"): LongType(),
    ("int", "double"): DoubleType(),
    ("float", "double"): DoubleType(),
    ("bigint", "double"): _WIDE_DECIMAL,
}

# Partition values that would be read back as null. They are escaped with an extra trailing "~".
_PARTITION_ESCAPE_PATTERN = "^(?:|__HIVE_DEFAULT_PARTITION__)~*"


class SchemaMismatch(ValueError):
    """The incoming schema is incompatible with the table. Nothing was written."""


class MissingTable(LookupError):
    """No table exists at the given path."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).limit(0).drop("id").to(schema.toNullable())


def partition_value(value: ColumnOrName) -> Column:
    """Cast a column to its string partition value."""
    return column(value).cast("string")


def collect_partitions(*values: ColumnOrName) -> Column:
    """Build an aggregate that collects the distinct partition values of the given columns."""
    partition_sets = [
        F.collect_set(F.array(partition_value(value))) for value in values
    ]
    return F.array_distinct(F.flatten(F.concat(*partition_sets)))


def list_partitions(rows: DataFrame, partition_by: str) -> list[str | None]:
    """Return the distinct partition values in ``rows``."""
    return rows.agg(collect_partitions(partition_by)).first()[0]


def _is_compatible_type(incoming: DataType, stored: DataType) -> bool:
    if isinstance(incoming, StructType) and isinstance(stored, StructType):
        return not _find_incompatible_fields(incoming, stored)
    if isinstance(incoming, ArrayType) and isinstance(stored, ArrayType):
        return _is_compatible_type(incoming.elementType, stored.elementType)
    type_pair = (incoming.simpleString(), stored.simpleString())
    return (
        type_pair[0] == type_pair[1]
        or type_pair in _WIDENINGS
        or isinstance(incoming, NullType)
    )


def _find_incompatible_fields(incoming: StructType, stored: StructType) -> list[str]:
    return [
        field.simpleString()
        for field in incoming
        if field.name not in stored.names
        or not _is_compatible_type(field.dataType, stored[field.name].dataType)
    ]


def _widen_type(stored: DataType, incoming: DataType) -> DataType:
    """Recursively add incoming fields to the stored type and widen its numeric types."""
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        types = {field.name: field.dataType for field in stored}
        for field in incoming:
            types[field.name] = _widen_type(
                types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_widen_type(stored.elementType, incoming.elementType))
    return _COMMON_TYPES.get((stored.simpleString(), incoming.simpleString()), stored)


@dataclass(frozen=True)
class Table(ABC):
    """Format-independent table interface. Use ``lake.open_table`` to get an instance."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    gathers_days: bool = True

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the schema, or ``None`` if the table does not exist. Raise on unreadable data."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Append schema-compatible rows, creating the table if needed, and return the row count.

        ``batch`` is a (stream ID, batch ID) pair; transactional formats commit each only once.
        """

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema. Intended for tables that can be rebuilt."""

    @abstractmethod
    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str | None]
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``, leaving other files untouched.

        ``rows`` may be read from this table.
        """

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream existing rows, then newly appended rows. Rewritten rows are emitted again."""

    @abstractmethod
    def _rows(self, schema: StructType) -> DataFrame:
        """Read the current rows of an existing table."""

    @abstractmethod
    def _data_files(self) -> DataFrame:
        """Read the current rows as a plain scan that exposes file metadata."""

    @abstractmethod
    def _declare(self, schema: StructType) -> None:
        """Record an initial or widened schema without modifying any data."""

    def recover(self) -> None:
        """Complete an interrupted write, for formats that can leave one partially applied."""

    def insert(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append rows whose keys are expected to be new. Transactional formats enforce this."""
        return self.append(rows)

    def fed_by(self, source_df: DataFrame) -> Self:
        """Return a copy configured to write rows that keep the task partitioning of ``source_df``.

        Only the partition column is scanned. If tasks average enough rows per table partition, the
        write skips the shuffle; otherwise it rebalances as usual to avoid many small files.
        """
        tasks_df = source_df.select(
            F.spark_partition_id().alias("_task"), *self._layout
        )
        avg_rows = (
            tasks_df.groupBy(tasks_df.columns).count().agg(F.avg("count")).first()[0]
            or 0
        )
        min_rows = int(self.spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
        return replace(self, gathers_days=avg_rows < min_rows)

    def sole_writer(self) -> AbstractContextManager[None]:
        """Return a blocking exclusive lock for loads whose writes depend on the table's data."""
        return exclusive(self.spark, self.path, wait=True)

    @property
    def changes(self) -> ChangedDays:
        return ChangedDays(self.control_file("changes.json"))

    def exists(self) -> bool:
        return self.schema() is not None

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        schema = self.schema()
        if schema is None:
            raise MissingTable(f"there is no table at {self.path}")
        rows = self._unescaped(self._rows(schema))
        return rows if partitions is None else rows.filter(self.holds(partitions))

    @contextmanager
    def new_rows(
        self, bookmark: StoragePath, load_time_col: str
    ) -> Iterator[DataFrame]:
        """Yield rows written since ``bookmark``, and advance it if the block exits without error.

        Only changed partitions are scanned, filtered on ``load_time_col``. The last load is read
        again, because some of its files may have appeared after the previous file listing.
        """
        version, high_water_mark = bookmark.read_json() or (None, None)
        changed_days, version = self.changes.since(version)
        rows = self.read(changed_days)
        if high_water_mark is not None:
            rows = rows.filter(
                F.col(load_time_col) >= F.timestamp_micros(F.lit(high_water_mark))
            )
        max_load_time = rows.agg(F.max(F.unix_micros(load_time_col))).first()[0]
        yield rows
        bookmark.write_json(
            [version, high_water_mark if max_load_time is None else max_load_time]
        )

    def holds(self, partitions: Iterable[str | None]) -> Column:
        """Build a filter on the given partitions that Spark can use for partition pruning."""
        return is_one_of(partition_value(self.partition_by), partitions)

    def files(self, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
        """Count rows, files and small files per partition without reading any data columns."""
        return self._unescaped(
            self._data_files()
            .groupBy(self.partition_by, "_metadata.file_path", "_metadata.file_size")
            .count()
            .groupBy(self.partition_by)
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.count_if(F.col("file_size") < small_file_bytes).alias("small_files"),
            )
        )

    def widen(self, schema: StructType) -> None:
        """Create the table or evolve its schema without rewriting any files.

        Adds missing fields, including nested ones, and widens numeric types.
        """
        self.create(schema)
        stored = self.schema()
        if (
            widened := _widen_type(stored, schema)
        ).simpleString() != stored.simpleString():
            self._declare(widened)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema, filling missing columns with null. Raise on a mismatch."""
        schema = self.schema()
        if incompatible_fields := _find_incompatible_fields(rows.schema, schema):
            raise SchemaMismatch(
                f"{self.path} has no place for {', '.join(incompatible_fields)}"
            )
        return rows.to(schema)

    def control_file(self, name: str) -> StoragePath:
        """Return the path of a metadata file in the table directory that data readers ignore."""
        return StoragePath(self.spark, f"{self.path}/_{name}")

    @property
    def _layout(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _in_even_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance, if enabled, so a small partition goes to one task and a large one is split."""
        return rows.hint("rebalance", *self._layout) if self.gathers_days else rows

    def _escaped(self, rows: DataFrame) -> DataFrame:
        """Escape string partition values so they round-trip through directory names."""
        if (partition_col := self.partition_by, "string") not in rows.dtypes:
            return rows
        return rows.withColumn(
            partition_col,
            F.regexp_replace(partition_col, rf"{_PARTITION_ESCAPE_PATTERN}\z", "$0~"),
        )

    def _day(self, escaped_df: DataFrame) -> Column:
        """Return an expression for the unescaped partition value."""
        if (partition_col := self.partition_by, "string") not in escaped_df.dtypes:
            return column(partition_col)
        return F.regexp_replace(
            partition_col, rf"({_PARTITION_ESCAPE_PATTERN})~\z", "$1"
        )

    def _unescaped(self, escaped_df: DataFrame) -> DataFrame:
        return escaped_df.withColumns(
            {name: self._day(escaped_df) for name in self._layout}
        )

    @staticmethod
    def _folder_name(partition: str | None) -> str | None:
        needs_escape = partition is not None and re.fullmatch(
            _PARTITION_ESCAPE_PATTERN, partition
        )
        return f"{partition}~" if needs_escape else partition
