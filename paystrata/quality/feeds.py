"""Feed health metrics: missing messages, dropped fields, late-arriving payments and outages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystrata.functions.money import safe_divide
from paystrata.functions.payloads import decode_json_text
from paystrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from paystrata.layers.bronze import INGESTED_AT
from paystrata.operators.ordered import OrderSpec, next_value, ordered_scan
from paystrata.quality.fields import aggregate_fields
from paystrata.schemas import SWIPE_PAYLOAD

REFRESH_INTERVAL = 15 * MINUTE

_OFFSETS_PER_BLOCK = 8192


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges, given ``partition``, ``offset`` and ``kafka_timestamp`` columns.

    A topic has few partitions, so offsets are first sorted in blocks for parallelism. Only offsets
    at a block or gap boundary are then compared across blocks.
    """
    block_window = Window.partitionBy("partition", "block").orderBy("offset")
    offset = F.col("offset")
    adjacency_flags = {
        "has_previous": (offset - F.lag(offset).over(block_window)).eqNullSafe(1),
        "has_next": (F.lead(offset).over(block_window) - offset).eqNullSafe(1),
    }
    boundaries = (
        messages.withColumn("block", floor_div(offset, _OFFSETS_PER_BLOCK))
        .repartition("partition", "block")
        .groupBy("partition", "block", "offset")
        .agg(F.min("kafka_timestamp").alias("time"))
        .withColumns(adjacency_flags)
        .filter(~(F.col("has_previous") & F.col("has_next")))
        .select("partition", "offset", "time", "has_next")
    )
    order = OrderSpec(["partition"], "offset")
    with_next = ordered_scan(
        boundaries, order, next=next_value(F.struct(offset, "time"))
    )
    missing_count = F.col("next.offset") - offset - 1
    return with_next.filter(~F.col("has_next") & (missing_count > 0)).select(
        "partition",
        (offset + 1).alias("first_missing"),
        (offset + missing_count).alias("last_missing"),
        missing_count.alias("missing_count"),
        F.col("time").alias("time_before"),
        F.col("next.time").alias("time_after"),
    )


def find_time_gaps(
    sources: Mapping[str, DataFrame], gap_threshold: int = REFRESH_INTERVAL
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each source's single timestamp column.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last
    timestamps are needed. The number of rows to sort therefore does not grow with feed volume.
    """
    source_dfs = [
        df.toDF("time").withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    timestamps = reduce(DataFrame.union, source_dfs).filter(F.isnotnull("time"))
    buckets = timestamps.groupBy("source", period_index("time", gap_threshold)).agg(
        F.min("time").alias("first"), F.max("time").alias("silent_from")
    )
    gap_end = F.lead("first").over(Window.partitionBy("source").orderBy("first"))
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.select("source", "silent_from", gap_end.alias("silent_until"))
        .filter(gap_micros > gap_threshold)
        .withColumn("silent_seconds", gap_micros / SECOND)
    )


def late_arrivals(bronze_swipes: DataFrame) -> DataFrame:
    """Count all swipes, and those with an earlier event date, per arrival date and delay band."""
    delay = micros_between("event_time", "kafka_timestamp")
    delay_band = (
        F.when(delay.isNull(), "unknown")
        .when(delay < 0, "future")
        .when(delay < MINUTE, "minute")
        .when(delay < HOUR, "hour")
        .when(delay < DAY, "day")
        .otherwise("longer")
    )
    arrival_date = utc_date("kafka_timestamp")
    event_date = utc_date("event_time")
    delays = bronze_swipes.select(
        arrival_date.alias("arrival_date"),
        delay_band.alias("delay_band"),
        F.when(event_date < arrival_date, event_date).alias("old_day"),
        delay.alias("delay"),
    )
    return delays.groupBy("arrival_date", "delay_band").agg(
        F.count("*").alias("row_count"),
        F.count("old_day").alias("old_day_rows"),
        F.count_distinct("old_day").alias("old_days"),
        (F.max("delay") / SECOND).alias("max_delay_seconds"),
    )


def ingest_backlog(
    bronze_swipes: DataFrame, period: int = REFRESH_INTERVAL
) -> DataFrame:
    """Return the arrived, ingested and backlog message counts per topic partition and period.

    Each message is counted once on arrival and once on ingestion, so the backlog is a running sum
    regardless of how many periods a message waited. Periods with no activity are included if they
    have a backlog.
    """
    exploded_times = F.posexplode(F.array("kafka_timestamp", INGESTED_AT)).alias(
        "step", "time"
    )
    ingest_lag = micros_between("kafka_timestamp", INGESTED_AT).alias("wait")
    is_ingestion = F.col("step") == 1
    events = bronze_swipes.select("partition", ingest_lag, exploded_times)
    period_stats = events.groupBy(
        "partition", period_index("time", period).alias("number")
    ).agg(
        F.count_if(~is_ingestion).alias("arrived_count"),
        F.count_if(is_ingestion).alias("ingested_count"),
        F.max(F.when(is_ingestion, F.col("wait"))).alias("wait"),
    )
    period_id = F.col("number")
    window = Window.partitionBy("partition").orderBy("number")
    backlog = F.sum(F.col("arrived_count") - F.col("ingested_count")).over(window)
    fill_through = F.coalesce(
        F.when(backlog > 0, F.lead(period_id).over(window) - 1), period_id
    )
    backlog_df = period_stats.withColumns({"backlog": backlog, "through": fill_through})
    has_activity = F.col("shown") == period_id
    return backlog_df.withColumn(
        "shown", F.explode(F.sequence(period_id, "through"))
    ).select(
        "partition",
        period_start("shown", period).alias("period_start"),
        F.when(has_activity, F.col("arrived_count"))
        .otherwise(0)
        .alias("arrived_count"),
        F.when(has_activity, F.col("ingested_count"))
        .otherwise(0)
        .alias("ingested_count"),
        "backlog",
        F.when(has_activity, F.col("wait") / SECOND).alias("max_wait_seconds"),
    )


def day_completeness(payments: DataFrame) -> DataFrame:
    """Return the cumulative share of each day's ``gold.payments`` ingested, by days of delay.

    This shows how long a day's gold metrics keep changing and when they can be considered final.
    """
    days_late = F.greatest(
        F.datediff(utc_date(INGESTED_AT), "event_date"), F.lit(0)
    ).alias("days_late")
    dated_df = payments.filter(F.isnotnull("event_date"))
    counts = dated_df.groupBy("channel", "event_date", days_late).agg(
        F.count("*").alias("added_count")
    )
    day_window = Window.partitionBy("channel", "event_date")
    added_sum = F.sum("added_count")
    return counts.withColumns(
        {
            "known_count": added_sum.over(day_window.orderBy("days_late")),
            "final_count": added_sum.over(day_window),
        }
    ).withColumn("completeness", safe_divide("known_count", "final_count"))


def payload_fields(
    messages: DataFrame, schema: StructType = SWIPE_PAYLOAD
) -> DataFrame:
    """Profile each field path and JSON type in the messages, flagging the fields in ``schema``.

    Ingestion permanently drops all other fields, so this shows when the schema needs to evolve.
    """
    measures = {"message_count": F.sum, "first_seen": F.min, "last_seen": F.max}
    payloads = messages.select(
        decode_json_text("value"), F.lit(1), "timestamp", "timestamp"
    )
    field_stats = aggregate_fields(payloads.toDF("text", *measures), [], measures)
    return field_stats.groupBy(
        F.col("field_path").alias("field"),
        "json_type",
        F.col("field_path").isin(schema.names).alias("is_ingested"),
    ).agg(*[agg_func(name).alias(name) for name, agg_func in measures.items()])
