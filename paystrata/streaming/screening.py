"""Streaming fraud screening of swipes, using a saved model and each card's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paystrata.functions.money import is_finite, safe_divide
from paystrata.functions.times import (
    DAY,
    is_before,
    micros_between,
    utc_date,
    utc_hour,
    parse_utc_time,
)
from paystrata.layers.bronze import ARRIVAL_ORDER, MESSAGE_KEY
from paystrata.models import classifier
from paystrata.models.classifier import bucketize, log_bucketize
from paystrata.operators.ordered import OrderSpec, ordered_scan, rows_after
from paystrata.operators.ranking import dedupe_by_key
from paystrata.operators.skew import find_hot_keys, narrow_to, salted_join
from paystrata.reports.disputes import fraud_reports, with_fraud_label
from paystrata.sources.lake import checkpoint_folder, open_table
from paystrata.sources.scratch import materialize, materialize_with_count
from paystrata.sources.tables import Table
from paystrata.streaming.arrivals import (
    LIVE_SWIPE_SCHEMA,
    DeduplicatedSwipes,
    live_swipes,
)
from paystrata.streaming.relay import BatchStagingArea
from paystrata.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Batch,
    Trigger,
    run_batches,
)

_SCREENED_SCHEMA = """event_id string, card_token string, kafka_timestamp timestamp, prior_swipes bigint,
    card_reported boolean, fraud_probability double, day date"""
_CLAIM_SCHEMA = "event_id string, opened_at timestamp"
_EVENT_SCHEMA = f"""{LIVE_SWIPE_SCHEMA}, swipes bigint, priced bigint, amounts bigint,
    reported_after struct<time: bigint, partition: int, offset: bigint>"""
_SUM_COLUMNS = ("swipes", "priced", "amounts")
_SHRINKAGE = 2.0
_REPORT_WINDOW_DAYS = 7

# Sum log amounts as integer thousandths so that totals do not depend on batch boundaries.
_LOG_AMOUNT_SCALE = 1000


def _arrival_order_key() -> Column:
    return F.struct(F.unix_micros("kafka_timestamp").alias("time"), *MESSAGE_KEY)


def _country_key() -> Column:
    """Encode the country as a non-null, non-empty key. The empty string is the card-level scope."""
    return F.to_json(F.struct("country"))


def _scaled_log_amount() -> Column:
    return F.floor(
        F.when(is_finite("amount_usd"), F.log1p("amount_usd")) * _LOG_AMOUNT_SCALE
    )


def _extract_fraud_claims(disputes: DataFrame) -> DataFrame:
    return (
        fraud_reports(disputes)
        .dropna(subset="opened_at")
        .select("event_id", "opened_at")
    )


def _build_report_events(swipes: DataFrame, claims: DataFrame) -> DataFrame:
    """Return, per fraud claim, the arrival position after which its card counts as reported."""
    claim_position = F.struct(
        F.unix_micros("opened_at").alias("time"),
        F.lit(2**31 - 1).alias("partition"),
        F.lit(2**63 - 1).alias("offset"),
    )
    swipe_arrivals = swipes.select(
        "event_id", "card_token", _arrival_order_key().alias("arrival")
    )
    reported_after = F.greatest("arrival", claim_position).alias("reported_after")
    return swipe_arrivals.join(claims, "event_id").select("card_token", reported_after)


def _compute_subtotals(swipes: DataFrame) -> DataFrame:
    """Aggregate swipe counts and log amounts by card and country. Plain sums avoid a sort."""
    return swipes.groupBy("card_token", "country").agg(
        F.count("*").alias("swipes"),
        F.count(_scaled_log_amount()).alias("priced"),
        F.sum(_scaled_log_amount()).alias("amounts"),
    )


def _compute_card_totals(events: DataFrame) -> DataFrame:
    """Aggregate subtotals and report events into ``totals`` per card and per (card, country)."""
    country_scope = F.when(F.isnotnull("swipes"), _country_key())
    scoped_events = events.withColumn(
        "scope", F.explode(F.array_compact(F.array(F.lit(""), country_scope)))
    )
    totals = F.struct(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _SUM_COLUMNS],
        F.min("reported_after").alias("reported_after"),
    )
    grouped = scoped_events.filter(F.isnotnull("card_token")).groupBy(
        "card_token", "scope"
    )
    return grouped.agg(totals.alias("totals"))


def _with_card_history(swipes: DataFrame, totals: DataFrame) -> DataFrame:
    """Add point-in-time card history to the latest swipes.

    A swipe's history is its card's totals minus that swipe and all later ones.
    """
    one = F.lit(1)
    log_amount = F.coalesce(_scaled_log_amount(), F.lit(0))
    increments = {
        "swipes": one,
        "priced": F.isnotnull(_scaled_log_amount()).cast("int"),
        "amounts": log_amount,
    }
    enriched = ordered_scan(
        swipes.withColumns(
            {"at": _arrival_order_key()["time"], "scope": _country_key()}
        ),
        OrderSpec(["card_token"], "at", MESSAGE_KEY),
        later_here=rows_after().with_same("scope"),
        **{f"later_{name}": rows_after(value) for name, value in increments.items()},
    )
    card_totals = totals.filter(F.col("scope") == "").select(
        "card_token", F.col("totals").alias("card")
    )
    scoped_swipes = swipes.withColumn("scope", _country_key())
    for lookup, join_keys in (
        (card_totals, ["card_token"]),
        (totals, ["card_token", "scope"]),
    ):
        enriched = salted_join(
            enriched, lookup, join_keys, "left", find_hot_keys(scoped_swipes, join_keys)
        )
    prior_totals = {
        name: F.col("card")[name] - F.col(f"later_{name}") - increments[name]
        for name in increments
    }
    return enriched.withColumns(
        {
            "prior_swipes": F.coalesce(prior_totals["swipes"], F.lit(0)),
            "card_reported": (
                _arrival_order_key() > F.col("card.reported_after")
            ).eqNullSafe(True),
            "same_country": F.col("totals.swipes") - F.col("later_here") - 1,
            "usual_amount": safe_divide(
                prior_totals["amounts"], prior_totals["priced"]
            ),
        }
    )


@dataclass(frozen=True)
class SwipeScreeningPipeline:
    """Scores swipes arriving at or after ``cutoff`` into ``screened_swipes`` under ``root``.

    Runs three streams: one deduplicates swipes, one aggregates each batch per card and looks up
    the cards of disputed swipes, and one maintains running totals per card. All three use keyed
    sums or lookups, so they tolerate hot keys. A batch with new disputes scans the stored swipes
    for their event IDs.
    """

    spark: SparkSession
    root: str
    cutoff: str

    @property
    def table(self) -> Table:
        return open_table(self.spark, f"{self.root}/screened_swipes", "day")

    @property
    def model(self) -> str:
        return f"{self.root}/screening_model"

    def train(self, bronze: DataFrame, disputes: DataFrame) -> None:
        """Fit and save the model on the swipes and disputes that arrived before the cutoff."""
        historical_swipes = live_swipes(
            bronze.filter(is_before("kafka_timestamp", self.cutoff))
        )
        swipes = materialize(
            dedupe_by_key(historical_swipes, "event_id", ARRIVAL_ORDER)
        )
        known_disputes = disputes.filter(is_before("opened_at", self.cutoff))
        claims, claim_count = materialize_with_count(
            _extract_fraud_claims(known_disputes)
        )
        reports = _build_report_events(
            narrow_to(swipes, claims, ["event_id"], claim_count), claims
        )
        events = _compute_subtotals(swipes).unionByName(
            reports, allowMissingColumns=True
        )
        approved = _with_card_history(
            swipes, materialize(_compute_card_totals(events))
        ).filter("not declined")
        features = self._features()
        training_data = with_fraud_label(approved, known_disputes).withColumns(features)
        classifier.train(training_data, "is_fraud", features, self.model, _SHRINKAGE)

    def start(
        self,
        bronze: DataFrame,
        disputes: DataFrame,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start screening. Both input streams must begin with the history before the cutoff."""
        checkpoint = checkpoint_folder(self.root, "screening")
        deduplicated = DeduplicatedSwipes(self.spark, checkpoint)
        deduplicated.start(bronze, trigger)

        claim_staging = BatchStagingArea(
            self.spark, f"{checkpoint}/claims", _CLAIM_SCHEMA
        )
        event_staging = BatchStagingArea(
            self.spark, f"{checkpoint}/events", _EVENT_SCHEMA
        )

        def stage_events(batch: Batch) -> None:
            swipes = batch.rows.filter(F.isnull("opened_at")).drop(
                "opened_at", "caught_up_to"
            )
            new_claims = batch.rows.filter(F.isnotnull("opened_at")).select(
                "event_id", "opened_at"
            )
            new_claims, claim_count = materialize_with_count(new_claims)
            # A claim may arrive before or after its swipe. Duplicate matches do not affect min().
            reports = _build_report_events(swipes, claim_staging.read())
            if claim_count:
                disputed_swipes = narrow_to(
                    deduplicated.relay.read(), new_claims, ["event_id"], claim_count
                )
                reports = reports.union(
                    _build_report_events(disputed_swipes, new_claims)
                )
                claim_staging.publish(new_claims, batch.id)
            card_updates = _compute_subtotals(swipes).unionByName(
                reports, allowMissingColumns=True
            )
            swipes_to_score = swipes.filter(~is_before("kafka_timestamp", self.cutoff))
            event_staging.publish(
                swipes_to_score.unionByName(card_updates, allowMissingColumns=True),
                batch.id,
                even=True,
            )

        arrivals = deduplicated.relay.stream().unionByName(
            _extract_fraud_claims(disputes), allowMissingColumns=True
        )
        run_batches(arrivals, stage_events, f"{checkpoint}/reports", trigger)

        events = event_staging.stream()
        is_swipe = F.isnotnull("event_id")
        swipes_to_score = events.filter(is_swipe).select(
            StructType.fromDDL(LIVE_SWIPE_SCHEMA).names
        )
        stream = swipes_to_score.unionByName(
            _compute_card_totals(events.filter(~is_swipe)), allowMissingColumns=True
        )
        self.table.create(StructType.fromDDL(_SCREENED_SCHEMA))
        return run_batches(
            stream, self._write, f"{checkpoint}/cards", trigger, "update"
        )

    def _write(self, batch: Batch) -> int:
        rows = materialize(batch.rows)
        swipes = rows.filter(F.isnull("totals")).select(
            StructType.fromDDL(LIVE_SWIPE_SCHEMA).names
        )
        totals = rows.filter(F.isnotnull("totals")).select(
            "card_token", "scope", "totals"
        )
        featurized = _with_card_history(swipes, totals).withColumns(self._features())
        scored = classifier.score(featurized, self.model, "fraud_probability")
        screened = scored.withColumn("day", utc_date("kafka_timestamp")).to(
            self.table.schema()
        )
        return batch.append(self.table, screened, ["event_id"])

    def _features(self) -> dict[str, Column]:
        age_days = F.floor(
            micros_between("kafka_timestamp", F.lit(parse_utc_time(self.cutoff))) / DAY
        )
        in_report_window = is_before("kafka_timestamp", self.cutoff) & (
            age_days < _REPORT_WINDOW_DAYS
        )
        return {
            "score": bucketize("fraud_score", 0.1),
            "entry_mode": F.col("pos_entry_mode"),
            "category": F.col("mcc"),
            "time": F.floor(utc_hour("event_time") / 4),
            "amount": bucketize(_scaled_log_amount() / _LOG_AMOUNT_SCALE, 0.6),
            "amount_for_card": bucketize(
                (_scaled_log_amount() - F.col("usual_amount")) / _LOG_AMOUNT_SCALE
            ),
            "country_for_card": bucketize(
                safe_divide("same_country", "prior_swipes"), 0.2
            ),
            "history": log_bucketize("prior_swipes"),
            "reported": F.col("card_reported"),
            # Controls for label delay: fraud just before the cutoff may not be reported yet.
            "unreported_for": F.when(in_report_window, age_days),
        }
