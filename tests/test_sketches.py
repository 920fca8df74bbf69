"""Approximate dashboard metrics stay within their stated error bounds of the exact values."""

from datetime import timedelta

import pytest

from paystrata.specs import load_spec
from tests.brute_force import count_values_by_key
from tests.support import run_duckdb_sql, parametrize_queries, collect_sorted_tuples

EXTRACTS = "large", "awkward", "empty"


@parametrize_queries("approx_active_payers", *EXTRACTS)
def test_active_payers(result, extracts, data):
    payments = run_duckdb_sql(load_spec("daily_payers"), extracts[data])
    daily_payers = count_values_by_key(payments, ["channel", "event_date"], "payer")
    actual = collect_sorted_tuples(result)
    assert [row[:2] for row in actual] == sorted(daily_payers)
    for channel, day, count, *estimates in actual:
        assert count == daily_payers[channel, day].total()
        for estimate, window_days in zip(estimates, (1, 7), strict=True):
            window_payers = [
                daily_payers.get((channel, day - timedelta(lag)), ())
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*window_payers)), rel=0.05, abs=2
            )


@parametrize_queries("approx_amount_quantiles", *EXTRACTS)
def test_amount_quantiles(result, extracts, data):
    payments = run_duckdb_sql(load_spec("daily_amounts"), extracts[data])
    groups = count_values_by_key(
        payments, ["event_date", "channel", "currency"], "money"
    )
    actual = collect_sorted_tuples(result)
    assert len(actual) == len(groups)
    for row in actual:
        amount_counts, count, estimates = groups[row[:3]], row[3], row[4:]
        assert count == amount_counts.total()
        assert (
            min(amount_counts)
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= max(amount_counts)
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            count_below = sum(
                frequency
                for amount, frequency in amount_counts.items()
                if amount < estimate
            )
            rank_tolerance = 0.005 * count + 1
            assert (
                count_below - rank_tolerance
                <= quantile * count
                <= count_below + amount_counts[estimate] + rank_tolerance
            )


@parametrize_queries("approx_heavy_payees", *EXTRACTS)
def test_heavy_payees(result, extracts, data):
    daily_payees = count_values_by_key(
        run_duckdb_sql(load_spec("daily_payees"), extracts[data]),
        ["batch_date"],
        "receiver_vpa",
    )
    actual = collect_sorted_tuples(result)
    for day, payee, estimate, count in actual:
        payee_counts = daily_payees[(day,)]
        assert count == payee_counts.total() and payee_counts[payee] >= 0.01 * count
        assert abs(estimate - payee_counts[payee]) <= 0.005 * count
    assert {row[:2] for row in actual} >= {
        (day, payee)
        for (day,), payee_counts in daily_payees.items()
        for payee, count in payee_counts.most_common(50)
        if count >= 0.02 * payee_counts.total()
    }
