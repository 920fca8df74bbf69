"""End-to-end refresh from raw feeds to validated gold tables, callable from any scheduler."""

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.risk import FRAUD_THRESHOLD, MIN_TRANSFER
from paystrata.layers.gold import CARD_RISK_GRAIN, CHANNEL_GRAIN, UPI_DAILY_GRAIN
from paystrata.operators.skew import narrow_to
from paystrata.plans.ingest import ingest_transfers
from paystrata.plans.publish import export_gold, rebuild_gold, update_gold
from paystrata.plans.refine import refine_swipe_table, refine_transfer_table
from paystrata.plans.runs import RunRecord
from paystrata.quality.checks import (
    SumMatchesRowCount,
    ChecksFailed,
    NotNull,
    Rule,
    Unique,
    UniqueTogether,
    check_tables,
    require_passed,
)
from paystrata.sources.database import Database
from paystrata.sources.lake import GOLD_TABLES, Lake
from paystrata.sources.locks import exclusive
from paystrata.sources.messages import MessageSource
from paystrata.sources.scratch import materialize_with_count, scratch_scope
from paystrata.sources.tables import Table
from paystrata.streaming.ingest import (
    ingest_new_transfer_files,
    ingest_swipes,
    ingest_swipes_with_dead_letters,
)
from paystrata.streaming.runner import DRAIN_TRIGGER

log = logging.getLogger(__name__)

# Stages within a step run concurrently. Each step starts only after the previous one succeeds.
STEPS = {
    "bronze": ("bronze_upi", "bronze_cards"),
    "silver": ("silver_upi", "silver_cards"),
    "gold": tuple(GOLD_TABLES),
    "tests": ("tests",),
    "export": ("export",),
}

SILVER_KEYS = {"silver_upi": "txn_id", "silver_cards": "event_id"}

KEY_RULES = tuple(
    rule_cls(*table_key)
    for table_key in SILVER_KEYS.items()
    for rule_cls in (NotNull, Unique)
)
GOLD_RULES = (
    UniqueTogether("gold_upi_daily", ", ".join(UPI_DAILY_GRAIN)),
    UniqueTogether("gold_card_risk_daily", ", ".join(CARD_RISK_GRAIN)),
    UniqueTogether("gold_channel_daily", ", ".join(CHANNEL_GRAIN)),
    SumMatchesRowCount("gold_upi_daily", "txn_count", ("silver_upi",)),
    SumMatchesRowCount("gold_card_risk_daily", "txn_count", ("silver_cards",)),
    SumMatchesRowCount(
        "gold_channel_daily", "txn_count", ("silver_upi", "silver_cards")
    ),
)


@dataclass(frozen=True)
class Refresh:
    """Refresh a lake from a landing folder and a message source.

    By default each run loads the entire landing folder and processes all of bronze into silver.
    An ``incremental`` run, recommended for large lakes, loads each file once, refines only new
    bronze rows and validates only their keys. Both modes preserve all source fields and reject a
    load with a new field unless ``widen`` enables schema evolution. ``dead_letters`` quarantines
    invalid messages. If ``database`` is set, gold is exported after the quality checks pass.
    """

    lake: Lake
    landing: str
    source: MessageSource
    min_amount: float = MIN_TRANSFER
    threshold: float = FRAUD_THRESHOLD
    incremental: bool = False
    widen: bool = False
    dead_letters: bool = False
    database: Database | None = None
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=3)

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def run(self, until: str = "export") -> RunRecord:
        """Run the steps up to and including ``until``, resuming any unfinished run."""
        if until not in STEPS:
            raise ValueError(f"until must be one of {', '.join(STEPS)}")
        with exclusive(self.spark, self.lake.root):
            record = RunRecord(self.spark, self.lake.root)
            record.begin_or_resume()
            try:
                for step, stages in STEPS.items():
                    self._run_step(stages, record)
                    if step == until:
                        break
            except ChecksFailed:
                # End the run: resuming would only rerun the checks and never load new payments.
                record.end("tests failed")
                raise
            if record.has_succeeded("export"):
                record.end("complete")
                log.info("refresh of %s is complete", self.lake.root)
            return record

    def run_stage(self, stage: str, record: RunRecord) -> None:
        """Run a single stage. Every stage is safe to retry after a failure at any point."""
        spark, lake = self.spark, self.lake
        layer_paths = lake.bronze, lake.silver
        match stage:
            case "bronze_upi" if self.incremental:
                ingest_new_transfer_files(
                    spark, self.landing, lake.bronze, DRAIN_TRIGGER, widen=self.widen
                )
            case "bronze_upi":
                started_at = record.started_at
                is_retry = record.attempts(stage) > 1
                ingest_transfers(
                    spark,
                    self.landing,
                    lake.bronze,
                    widen=self.widen,
                    now=started_at,
                    resume=is_retry,
                )
            case "bronze_cards" if self.dead_letters:
                ingest_swipes_with_dead_letters(
                    spark, self.source, lake.bronze, DRAIN_TRIGGER
                )
            case "bronze_cards":
                ingest_swipes(spark, self.source, lake.bronze, DRAIN_TRIGGER)
            case "silver_upi":
                refine_transfer_table(
                    spark, *layer_paths, self.min_amount, incremental=self.incremental
                )
            case "silver_cards":
                refine_swipe_table(
                    spark, *layer_paths, self.threshold, incremental=self.incremental
                )
            case "tests" if self.incremental:
                require_increment_passed(lake)
            case "tests":
                require_passed(check_lake(lake))
            case "export":
                if self.database:
                    export_gold(spark, lake.gold, self.database)
            case _ if self.incremental or lake.tables()[stage].exists():
                update_gold(spark, lake.silver, lake.gold, stage)
            case _:
                rebuild_gold(spark, lake.silver, lake.gold, stage)

    def _run_step(self, stages: tuple[str, ...], record: RunRecord) -> None:
        with ThreadPoolExecutor(len(stages)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._persevere),
                    stage,
                    record,
                )
                for stage in stages
                if not record.has_succeeded(stage)
            ]
        for future in futures:
            future.result()

    def _persevere(self, stage: str, record: RunRecord) -> None:
        for retries_left in range(self.retries, -1, -1):
            record.begin_stage(stage)
            try:
                self.run_stage(stage, record)
            except Exception as error:
                record.end_stage(stage, "failed")
                if not retries_left or isinstance(error, ChecksFailed):
                    raise
                log.warning(
                    "%s failed and is retried in %s: %s", stage, self.retry_delay, error
                )
                time.sleep(self.retry_delay.total_seconds())
            else:
                record.end_stage(stage, "succeeded")
                return


def check_lake(
    lake: Lake, rules: Sequence[Rule] = (*KEY_RULES, *GOLD_RULES)
) -> DataFrame:
    """Check the stored silver and gold tables and return one result row per rule."""
    table_names = (*SILVER_KEYS, *GOLD_TABLES)
    return check_tables(
        {name: lake.tables()[name].read() for name in table_names}, rules
    )


@scratch_scope()
def require_increment_passed(lake: Lake) -> None:
    """Validate gold and the silver keys added since each table last passed its checks.

    New keys are checked against the full silver table. Existing keys are scanned but not
    shuffled, and existing rows are counted from file footers.
    """
    for name, key in SILVER_KEYS.items():
        table = lake.tables()[name]
        rules = [rule for rule in KEY_RULES if rule.table == name]
        with table.new_rows(
            table.control_file("tested_through.json"), "_silver_timestamp"
        ) as new_df:
            new_keys, key_count = materialize_with_count(new_df.select(key))
            candidate_keys = narrow_to(
                table.read().select(key), new_keys, [key], key_count
            )
            require_passed(check_tables({name: candidate_keys}, rules))
    require_passed(check_lake(lake, GOLD_RULES))


def table_sizes(lake: Lake) -> DataFrame:
    """Return the row count, payment count and number of distinct days for each table."""

    def summarize_table(name: str, table: Table) -> DataFrame:
        payment_count = F.sum("txn_count") if name in GOLD_TABLES else F.count("*")
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(payment_count, F.lit(0)).alias("payment_count"),
            F.count_distinct(table.partition_by).alias("day_count"),
        )

    return reduce(
        DataFrame.union,
        [summarize_table(name, table) for name, table in lake.tables().items()],
    )
