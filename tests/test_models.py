"""Tests for the ML jobs: holdout accuracy, data leakage and robustness to dirty data."""

import math
from datetime import UTC, datetime
from unittest.mock import patch

import numpy
import pytest
from pyspark.sql import functions as F

from paystrata.extracts import Extract
from paystrata.functions.times import is_before
from paystrata.layers.silver import refine_swipes, refine_transfers
from paystrata.models.anomalies import anomaly_scores
from paystrata.models.card_fraud import fraud_probabilities
from paystrata.models.fitting import NotConverged
from paystrata.models.forecast import forecast_volume
from paystrata.models.queries import HOLDOUT_START
from paystrata.models.transfer_failure import failure_probabilities
from paystrata.session import overriding
from paystrata.specs import expand_subqueries, load_spec
from tests.brute_force import fit_isotonic_regression, log_loss, roc_area
from tests.feeds import make_dataframe, minutes_after, swipe, transfer
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_records,
    run_duckdb_sql,
    parametrize_queries,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.slow


@pytest.fixture
def awkward(spark, extracts):
    return Extract(spark, str(extracts["awkward"]))


@pytest.mark.parametrize("data", ["large", "realistic"])
def test_fraud_model_beats_feed_score_on_holdout_auc(spark, extracts, tmp_path, data):
    extract = Extract(spark, str(extracts[data]))
    disputes_df = extract.table("card_disputes")
    scored_df = fraud_probabilities(
        extract.swipes(), disputes_df, HOLDOUT_START, str(tmp_path)
    )
    assert_same_rows(
        collect_records(scored_df),
        run_duckdb_sql(load_spec("held_out_swipes"), extracts[data]),
    )
    auc = roc_area(
        *zip(*collect_sorted_tuples(scored_df, "is_fraud", "fraud_probability"))
    )
    reported_auc = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "quality")), "predictor", "roc_area"
        )
    )
    assert auc >= 0.8 and auc > reported_auc["feed_score"]
    assert reported_auc["model"] == pytest.approx(auc, abs=0.005)


def test_fraud_model_has_no_leakage_from_future_swipes_or_disputes(awkward, tmp_path):
    def predict(swipes_df, disputes_df, run_name):
        scored_df = fraud_probabilities(
            swipes_df, disputes_df, HOLDOUT_START, str(tmp_path / run_name)
        )
        return dict(collect_sorted_tuples(scored_df, "event_id", "fraud_probability"))

    swipes_df = awkward.swipes()
    disputes_df = awkward.table("card_disputes")
    full_scores = predict(swipes_df, disputes_df, "full")
    training_disputes_df = disputes_df.filter(is_before("opened_at", HOLDOUT_START))
    early_scores = predict(
        swipes_df.filter(is_before("event_time", "2024-03-26")),
        training_disputes_df,
        "early",
    )
    assert all(0 < probability < 1 for probability in full_scores.values())
    assert early_scores and early_scores == pytest.approx(
        {key: full_scores[key] for key in early_scores}
    )


@parametrize_queries("upi_failure_model", "large", "realistic")
def test_failure_model_beats_historical_failure_rate(result, extracts, data):
    assert_same_rows(
        result, run_duckdb_sql(load_spec("held_out_transfers"), extracts[data])
    )
    _, labels, predictions, baseline = zip(*collect_sorted_tuples(result))
    assert roc_area(labels, predictions) >= 0.58
    assert log_loss(labels, predictions) <= 0.97 * log_loss(labels, baseline)


def test_failure_model_has_no_leakage_from_holdout_labels(awkward, tmp_path):
    def predict(transfers_df, run_name):
        scored_df = failure_probabilities(
            transfers_df, HOLDOUT_START, str(tmp_path / run_name)
        )
        return dict(collect_sorted_tuples(scored_df, "txn_id", "failure_probability"))

    original_scores = predict(awkward.transfers(), "true")
    flipped_label = F.col("is_failed") == is_before("event_timestamp", HOLDOUT_START)
    assert original_scores and all(
        0 < probability < 1 for probability in original_scores.values()
    )
    mislabeled_df = awkward.transfers().withColumn("is_failed", flipped_label)
    assert original_scores == pytest.approx(predict(mislabeled_df, "flipped"))


@parametrize_queries("fraud_score_calibration", "realistic", "awkward")
def test_calibration_matches_isotonic_regression(result, extracts, data):
    assert_same_rows(
        result, run_duckdb_sql(load_spec("fraud_per_score"), extracts[data])
    )
    _, swipe_counts, fraud_counts, fitted = zip(*collect_sorted_tuples(result))
    assert fitted == pytest.approx(fit_isotonic_regression(fraud_counts, swipe_counts))


@parametrize_queries("card_segments", "large", "realistic", "awkward")
def test_segments_are_compact_clusters_of_card_usage(result, extracts, data):
    assert_same_rows(result, run_duckdb_sql(load_spec("card_usage"), extracts[data]))
    cards = numpy.array(
        [(math.log(count), *rest) for _, count, *rest in collect_sorted_tuples(result)]
    )
    features = cards[:, :4] / cards[:, :4].std(axis=0)
    segments = cards[:, 4].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = numpy.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.7 * features.var(
        axis=0
    ).sum() * len(features)


@parametrize_queries("bank_volume_forecast", "large", "realistic")
def test_forecast_beats_seasonal_naive_baseline(result, extracts, data):
    assert_same_rows(
        result, run_duckdb_sql(load_spec("held_out_hours"), extracts[data])
    )
    actual, last_week, forecast = numpy.array(
        [row[2:] for row in collect_sorted_tuples(result)]
    ).T
    assert ((forecast - actual) ** 2).mean() <= 0.9 * ((last_week - actual) ** 2).mean()


def test_forecast_uses_only_data_before_cutoff(awkward):
    def collect_forecast(transfers_df):
        forecast_df = forecast_volume(transfers_df, HOLDOUT_START)
        return collect_sorted_tuples(
            forecast_df, "sender_bank", "hour_start", "forecast_count"
        )

    full_forecast = collect_forecast(awkward.transfers())
    assert full_forecast and all(0 <= count < math.inf for *_, count in full_forecast)
    assert full_forecast == collect_forecast(
        awkward.transfers().filter(is_before("event_timestamp", HOLDOUT_START))
    )


def test_forecast_trains_on_older_history(spark):
    rows = [
        transfer(f"old {n}", sender_bank="OLD", timestamp="2024-01-10")
        for n in range(500)
    ]
    transfers_df = refine_transfers(
        make_dataframe(spark, "upi_transactions", [*rows, transfer("recent")])
    )
    forecast_df = forecast_volume(transfers_df, HOLDOUT_START).filter(
        "sender_bank = 'OLD'"
    )
    assert (
        sum(count for (count,) in collect_sorted_tuples(forecast_df, "forecast_count"))
        > 100
    )


def test_model_is_not_saved_when_fit_does_not_converge(awkward, tmp_path):
    with patch("paystrata.models.fitting.RUNAWAY_STEPS", 2), pytest.raises(
        NotConverged
    ):
        failure_probabilities(awkward.transfers(), HOLDOUT_START, str(tmp_path))
    assert not (tmp_path / "model").exists()


@parametrize_queries("stream_card_screening", "large")
def test_stream_screening_beats_feed_score_on_auc(result, extracts, data):
    sql = (
        "FROM $swipe_labels JOIN $swipes USING (event_id) WHERE txn_status = 'APPROVED'"
    )
    scores = dict(collect_sorted_tuples(result, "event_id", "fraud_probability"))
    approved = run_duckdb_sql(expand_subqueries(sql), extracts[data])
    rows = [row for row in approved if row["event_id"] in scores]
    labels = [row["is_fraud"] for row in rows]
    feed_auc = roc_area(
        labels, numpy.nan_to_num([row["fraud_score"] or 0.0 for row in rows])
    )
    assert roc_area(labels, [scores[row["event_id"]] for row in rows]) > max(
        feed_auc, 0.8
    )


@parametrize_queries("card_anomaly_scores", "large")
def test_anomaly_scores_rank_reported_fraud_higher(result, extracts, data):
    expected = run_duckdb_sql(load_spec("swipe_labels"), extracts[data])
    ids, scores = zip(*collect_sorted_tuples(result, "event_id", "anomaly_score"))
    assert list(ids) == [row["event_id"] for row in expected]
    assert roc_area([row["is_fraud"] for row in expected], scores) >= 0.7


def test_anomaly_score_measures_deviation_from_card_history(spark):
    baseline_swipes = [
        swipe(f"day {day}", event_time=minutes_after(1440 * day)) for day in range(9)
    ]
    unusual_swipes = [
        swipe("abroad", event_time=minutes_after(1440 * 9), country="DE"),
        swipe("costly", event_time=minutes_after(1440 * 10), amount=9000.0),
        swipe("cardless", card_token=None, amount=math.nan),
        swipe(
            "ancient", card_token="tok_2", event_time=datetime(1969, 1, 1, tzinfo=UTC)
        ),
        swipe("undated", event_time=None),
    ]
    scored_df = anomaly_scores(
        refine_swipes(
            make_dataframe(spark, "cc_swipes", baseline_swipes + unusual_swipes)
        )
    )
    ranked = collect_sorted_tuples(
        scored_df, "anomaly_score", "event_id", "main_reason"
    )
    assert [row[1:] for row in ranked[-2:]] == [
        ("abroad", "country"),
        ("costly", "amount"),
    ]
    assert ranked[:4] == [
        (0, event_id, None) for event_id in ("ancient", "cardless", "day 0", "undated")
    ]


def test_hot_key_handling_preserves_anomaly_scores(spark, awkward):
    expected = collect_records(anomaly_scores(awkward.swipes()))
    with overriding(spark, LARGE_SCALE_CONF):
        assert_same_rows(collect_records(anomaly_scores(awkward.swipes())), expected)


@parametrize_queries(
    [
        "card_fraud_model",
        "upi_failure_model",
        "fraud_score_calibration",
        "card_segments",
        "bank_volume_forecast",
        "card_anomaly_scores",
    ],
    "empty",
)
def test_empty_input_returns_empty_result(result):
    assert result == []
