"""CLI command handlers: thin wrappers that map parsed arguments to library calls."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date, timedelta
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paystrata.catalog import QUERIES
from paystrata.cli.options import (
    BRONZE,
    DATABASE,
    DEAD_LETTERS,
    FOLLOW,
    GOLD,
    INCREMENTAL,
    LAKE,
    LANDING,
    MIN_AMOUNT,
    SILVER,
    SOURCE,
    THRESHOLD,
    TRIGGER,
    EVOLVE_SCHEMA,
    Option,
    build_database,
    option,
    get_env_secret,
    build_message_source,
    build_trigger,
)
from paystrata.fraud.cases import publish_cases
from paystrata.functions.times import is_before
from paystrata.layers.bronze import INGESTED_AT
from paystrata.plans import (
    compaction,
    erasure,
    ingest,
    publish,
    refine,
    retention,
    rollback,
    star,
)
from paystrata.plans.refresh import Refresh, check_lake, table_sizes
from paystrata.quality import deliveries
from paystrata.quality.checks import require_passed
from paystrata.schemas import SWIPE_PAYLOAD
from paystrata.sources.filesystem import StoragePath
from paystrata.sources.lake import GOLD_TABLES, Lake, swipes_table, transfers_table
from paystrata.sources.landing import read_files
from paystrata.sources.locks import exclusive
from paystrata.sources.scratch import materialize
from paystrata.streaming import ingest as live
from paystrata.streaming import summaries
from paystrata.streaming.declines import DeclineRecoveries, DeclineStreaks
from paystrata.streaming.screening import SwipeScreeningPipeline
from paystrata.streaming.sessions import CardSessions

CommandHandler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[CommandHandler, tuple[Option, ...]]] = {}

_MONITORS = {
    monitor.name: monitor
    for monitor in (CardSessions, DeclineStreaks, DeclineRecoveries)
}
_MAX_DISPLAY_ROWS = 50
_DISPUTES = option("--disputes", "folder of Parquet files of disputes")


def command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand named after it, with its docstring as help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=40)


@command(
    LAKE,
    LANDING,
    *SOURCE,
    MIN_AMOUNT,
    THRESHOLD,
    INCREMENTAL,
    EVOLVE_SCHEMA,
    DEAD_LETTERS,
    DATABASE,
    option(
        "--retries", "further attempts per stage", type=int, default=Refresh.retries
    ),
    option(
        "--retry-delay",
        "seconds to wait",
        type=float,
        default=Refresh.retry_delay.seconds,
    ),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load both feeds through bronze, silver and gold, validate them, and optionally export."""
    lake = Lake(spark, args.lake)
    Refresh(
        lake,
        args.landing,
        build_message_source(args),
        min_amount=args.min_amount,
        threshold=args.threshold,
        incremental=args.incremental,
        widen=args.widen,
        dead_letters=args.dead_letters,
        database=build_database(args),
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_delay),
    ).run()
    _show(table_sizes(lake))


@command(
    LANDING,
    BRONZE,
    option(
        "--on-misfit",
        "if a file does not fit the table: refuse the load, widen the table or skip the file",
        choices=("refuse", "widen", "skip"),
        default="refuse",
    ),
)
def ingest_transfers(spark: SparkSession, args: Namespace) -> None:
    """Append all files in the landing folder to bronze."""
    if args.on_misfit == "skip":
        report = ingest.ingest_compatible_files(
            read_files(spark, args.landing), args.bronze
        )
        _show(report.groupBy("verdict", "fields").count())
    else:
        evolve_schema = args.on_misfit == "widen"
        ingest.ingest_transfers(spark, args.landing, args.bronze, widen=evolve_schema)


@command(LANDING, BRONZE, EVOLVE_SCHEMA, *TRIGGER)
def ingest_new_transfers(spark: SparkSession, args: Namespace) -> None:
    """Stream new landing files into bronze, ingesting each file once."""
    paths = (args.landing, args.bronze)
    trigger = build_trigger(args)
    live.ingest_new_transfer_files(
        spark, *paths, trigger, widen=args.widen
    ).awaitTermination()


@command(
    *SOURCE,
    BRONZE,
    *TRIGGER,
    DEAD_LETTERS,
    option(
        "--more-fields",
        "further payload fields, as in 'wallet_provider string'",
        default=None,
    ),
)
def ingest_swipes(spark: SparkSession, args: Namespace) -> None:
    """Stream card messages into bronze."""
    extra_fields = StructType.fromDDL(args.more_fields) if args.more_fields else []
    start_stream = (
        live.ingest_swipes_with_dead_letters
        if args.dead_letters
        else live.ingest_swipes
    )
    schema = StructType([*SWIPE_PAYLOAD, *extra_fields])
    start_stream(
        spark, build_message_source(args), args.bronze, build_trigger(args), schema
    ).awaitTermination()


@command(BRONZE, SILVER, MIN_AMOUNT, INCREMENTAL)
def refine_transfers(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate bronze transfers, and insert the new ones into silver."""
    refine.refine_transfer_table(
        spark, args.bronze, args.silver, args.min_amount, incremental=args.incremental
    )


@command(BRONZE, SILVER, THRESHOLD, INCREMENTAL)
def refine_swipes(spark: SparkSession, args: Namespace) -> None:
    """Clean, flag and deduplicate bronze swipes, and insert the new ones into silver."""
    refine.refine_swipe_table(
        spark, args.bronze, args.silver, args.threshold, incremental=args.incremental
    )


@command(
    BRONZE,
    SILVER,
    MIN_AMOUNT,
    option(
        "--since",
        "apply the loads ingested from this UTC time on",
        default="1970-01-01",
    ),
)
def update_current(spark: SparkSession, args: Namespace) -> None:
    """Upsert each transfer's latest record into the current-state table. Reruns are idempotent."""
    load_filter = ~is_before(INGESTED_AT, args.since)
    refine.update_current_transfers(
        transfers_table(spark, args.bronze).read(),
        args.silver,
        load_filter,
        args.min_amount,
    )


@command(BRONZE, MIN_AMOUNT, option("--output", "folder for the two quarantine tables"))
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Copy bronze rows that fail silver validation to quarantine, with the rejection reason."""
    transfers = transfers_table(spark, args.bronze)
    swipes = swipes_table(spark, args.bronze)
    deliveries.quarantine(transfers.read(), swipes.read(), args.output, args.min_amount)


@command(SILVER, GOLD)
def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild the daily summaries from silver."""
    for name in GOLD_TABLES:
        publish.rebuild_gold(spark, args.silver, args.gold, name)


@command(LAKE)
def check(spark: SparkSession, args: Namespace) -> None:
    """Validate keys and totals in silver and gold; fail if any check fails."""
    report = materialize(check_lake(Lake(spark, args.lake)))
    _show(report)
    require_passed(report)


@command(GOLD, DATABASE)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the gold tables to a relational database and verify the written data."""
    if (database := build_database(args)) is None:
        raise SystemExit("give --url")
    publish.export_gold(spark, args.gold, database)


@command(SILVER, option("--output", "folder for the masked table"))
def mask(spark: SparkSession, args: Namespace) -> None:
    """Write masked swipes for analysts, pseudonymizing cards with the salt in $PAYSTRATA_SALT."""
    swipes = swipes_table(spark, args.silver).read()
    publish.publish_masked_swipes(swipes, args.output, get_env_secret("PAYSTRATA_SALT"))


@command(LAKE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and deduplicate reloaded transfers. Stop the lake's streams first."""
    with exclusive(spark, args.lake):
        for name, table in Lake(spark, args.lake).tables().items():
            if name not in GOLD_TABLES and table.exists():
                compact_fn = (
                    compaction.compact_reloads
                    if name == "bronze_upi"
                    else compaction.compact
                )
                _show(compact_fn(table))


@command(
    LAKE,
    option("--first-day", "first event date to rescore", type=date.fromisoformat),
    option("--last-day", "last event date to rescore", type=date.fromisoformat),
    THRESHOLD,
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in silver and gold using the given fraud threshold."""
    lake = Lake(spark, args.lake)
    date_range = (args.first_day, args.last_day)
    with exclusive(spark, lake.root):
        refine.rescore_swipes(spark, lake.silver, *date_range, args.threshold)
        publish.update_gold(spark, lake.silver, lake.gold, "gold_card_risk_daily")


@command(LAKE, THRESHOLD)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Repair dead-letter records with type mismatches and insert them into silver."""
    lake = Lake(spark, args.lake)
    with exclusive(spark, lake.root):
        outcomes = refine.replay_dead_letters(
            spark, lake.bronze, lake.silver, args.threshold
        )
    _show(outcomes.groupBy("reason", "outcome").count())


@command(
    LAKE,
    option("--cards", "text file or folder with one card token per line"),
    option(
        "--also",
        "a folder with a quarantine or an archive",
        action="append",
        default=[],
    ),
)
def erase_cards(spark: SparkSession, args: Namespace) -> None:
    """Erase personal data for the given cards. Stop the lake's streams first."""
    cards = spark.read.text(args.cards).toDF("card_token")
    with exclusive(spark, args.lake):
        erasure.erase_cards(Lake(spark, args.lake), cards, args.also)


@command(
    LAKE,
    MIN_AMOUNT,
    option("--archive", "folder for the archive tables"),
    option("--before", "UTC time of ingestion before which a row has expired"),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive expired bronze rows that silver no longer needs. Stop the lake's streams first."""
    lake = Lake(spark, args.lake)
    with exclusive(spark, lake.root):
        _show(
            retention.archive_expired(lake, args.archive, args.before, args.min_amount)
        )


@command(
    LAKE,
    MIN_AMOUNT,
    option("--files", "text file with one URI of a loaded file per line"),
)
def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back transfer files in all three layers. Remove them from the landing folder first."""
    lake = Lake(spark, args.lake)
    files = spark.read.text(args.files).toDF("_source_file")
    with exclusive(spark, lake.root):
        _show(
            rollback.withdraw_files(lake, files, args.min_amount)
            .groupBy("outcome")
            .count()
        )


@command(SILVER, GOLD, option("--categories", "Parquet table of each mcc's sector"))
def build_star(spark: SparkSession, args: Namespace) -> None:
    """Publish the swipe star schema, pseudonymizing cards with the salt in $PAYSTRATA_SALT."""
    swipes = swipes_table(spark, args.silver).read()
    salt = get_env_secret("PAYSTRATA_SALT")
    star.publish_star(swipes, spark.read.parquet(args.categories), args.gold, salt)


@command(SILVER, GOLD, _DISPUTES)
def build_cases(spark: SparkSession, args: Namespace) -> None:
    """Build the daily case queue and its evidence table from card fraud rule alerts."""
    swipes = swipes_table(spark, args.silver).read()
    publish_cases(swipes, spark.read.parquet(args.disputes), args.gold)


@command(*SOURCE, SILVER, THRESHOLD, *TRIGGER)
def live_silver(spark: SparkSession, args: Namespace) -> None:
    """Stream card messages directly into the silver swipes table."""
    source = build_message_source(args)
    trigger = build_trigger(args)
    query = live.refine_swipes_stream(
        spark, source, args.silver, trigger, args.threshold
    )
    query.awaitTermination()


@command(LANDING, GOLD, MIN_AMOUNT, *TRIGGER)
def live_upi_daily(spark: SparkSession, args: Namespace) -> None:
    """Update the daily transfer summary as new files arrive."""
    paths = (args.landing, args.gold)
    trigger = build_trigger(args)
    summaries.maintain_upi_daily(
        spark, *paths, trigger, args.min_amount
    ).awaitTermination()


def _await_streams(spark: SparkSession) -> None:
    """Block until any active streaming query terminates, raising its error if it failed."""
    for stream in cycle(spark.streams.active):
        if stream.awaitTermination(1):
            return


@command(*SOURCE, FOLLOW, GOLD, THRESHOLD, *TRIGGER)
def live_risk_windows(spark: SparkSession, args: Namespace) -> None:
    """Update hourly card risk metrics per country from the card stream."""
    source = None if args.follow else build_message_source(args)
    summaries.maintain_risk_windows(
        spark, source, args.gold, build_trigger(args), args.threshold
    )
    _await_streams(spark)


@command(
    option("name", "what to watch for", choices=_MONITORS),
    *SOURCE,
    FOLLOW,
    GOLD,
    THRESHOLD,
    *TRIGGER,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Monitor the card stream for sessions, decline streaks or decline recoveries."""
    card_monitor = _MONITORS[args.name](spark, args.gold, args.threshold)
    card_monitor.start(
        None if args.follow else build_message_source(args), build_trigger(args)
    )
    _await_streams(spark)


@command(
    BRONZE,
    GOLD,
    _DISPUTES,
    option("--cutoff", "UTC time at which screening began"),
    *TRIGGER,
)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Score swipes as they arrive in bronze. The first run trains on data before the cutoff."""
    pipeline = SwipeScreeningPipeline(spark, args.gold, args.cutoff)
    bronze = swipes_table(spark, args.bronze)
    disputes = spark.read.parquet(args.disputes)
    if not StoragePath(spark, pipeline.model).exists():
        pipeline.train(bronze.read(), disputes)
    disputes_stream = spark.readStream.schema(disputes.schema).parquet(args.disputes)
    pipeline.start(bronze.stream(), disputes_stream, build_trigger(args))
    _await_streams(spark)


@command(
    option(
        "name",
        "a query, as 'paystrata list' names them",
        choices=QUERIES,
        metavar="NAME",
    ),
    option("data", "an extract, or the root of a lake"),
    option("--output", "new folder for the whole result, as Parquet", default=None),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query: a report, an audit, a model or a dry run of a job."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
