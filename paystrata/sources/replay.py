"""Replay archived files and messages as live feeds, for backfills and simulations."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName
from paystrata.functions.text import extract_file_name
from paystrata.functions.times import floor_div, is_before
from paystrata.operators.ordered import OrderSpec, ordered_scan, rows_before
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import Lake
from paystrata.sources.messages import MessageFolder
from paystrata.sources.scratch import observed, create_scratch_folder

# Default cutoff at which a replay stops a job.
MIDWEEK = "2024-04-04"

_TIMESTAMP_DIGITS = 18


def land_files(files: DataFrame, folder: str) -> None:
    """Write rows of ``file_name``, ``landed_at`` and ``body`` as files, from the executors.

    Not every file system supports setting modification times, so each name is prefixed with its
    landing time instead. The rest is URL-encoded. This prevents hidden files and path traversal.
    """
    target = StoragePath(files.sparkSession, folder)
    target.make_folder()
    uri = target.uri()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for prefix, name, body in zip(*batch.columns):
                path = f"{root}/{prefix.as_py()}-{quote(name.as_py(), safe='')}"
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(body.as_buffer())
        yield from ()

    prefix = F.lpad(F.unix_micros("landed_at").cast("string"), _TIMESTAMP_DIGITS, "0")
    write_df = files.select(prefix.alias("stamp"), "file_name", "body").mapInArrow(
        write_files, "n int"
    )
    write_df.write.format("noop").mode("append").save()


def landing_order(uri: ColumnOrName) -> Column:
    """Return a sort key that orders ``land_files`` output by archived landing time, then name."""
    return F.url_decode(extract_file_name(uri))


def archived_name(uri: ColumnOrName) -> Column:
    """Extract the original name of a file written by ``land_files``."""
    return F.substr(landing_order(uri), F.lit(_TIMESTAMP_DIGITS + 2))


def publish_backlog(
    messages: DataFrame, folder: str, messages_per_file: int
) -> MessageFolder:
    """Write archived messages as files whose modification times follow each partition's offsets."""
    ranked_df = ordered_scan(
        messages.withColumn("_topic", F.lit(0)),
        OrderSpec(["_topic"], "offset", ["partition"]),
        _place=rows_before(),
    )
    chunked_df = ranked_df.select(
        *messages.columns, floor_div("_place", messages_per_file).alias("file")
    )
    chunked_df, observation = observed(
        chunked_df.repartition("file"), files=F.max("file") + 1
    )
    chunked_df.write.partitionBy("file").parquet(folder)
    for file_index in range(observation.get["files"] or 0):
        partition_path = StoragePath(
            messages.sparkSession, f"{folder}/file={file_index}"
        )
        partition_path.date_files(1000 * (file_index + 1))
    return MessageFolder(f"{folder}/*", messages_per_file=messages_per_file)


def split_at(
    rows: DataFrame, arrival_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` (an ISO date or time) and the rest."""
    before_cutoff = is_before(arrival_col, cutoff)
    return rows.filter(before_cutoff), rows.filter(~before_cutoff)


def split_into_time_batches(
    rows: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split an archive into consecutive time ranges with roughly equal row counts."""
    micros = F.unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        rows.agg(F.percentile_approx(micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    bounds = [-(2**63), *sorted(set(cutoffs or ())), 2**63 - 1]
    return [
        rows.filter((micros > start) & (micros <= end))
        for start, end in pairwise(bounds)
    ]


class Rehearsal(Lake):
    """An empty scratch lake with its own landing folder and file-backed topic."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, create_scratch_folder(spark, "lake"))
        self.landing = f"{self.root}/landing"
        self.topic = MessageFolder(f"{self.root}/topic")
        self._run_ends: list[datetime] = []

    def land(self, files: DataFrame) -> None:
        land_files(files, self.landing)

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.topic.path)

    def end_run(self) -> None:
        self._run_ends.append(datetime.now(UTC))

    def run_of(self, audit_time_col: str) -> Column:
        """Return the 1-based number of the run that wrote each row."""
        ended_before = [
            (F.col(audit_time_col) > F.lit(end)).cast("int") for end in self._run_ends
        ]
        return sum(ended_before, F.lit(1))
