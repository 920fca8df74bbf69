"""Query results are unchanged when executor loss is simulated by dropping shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from paystrata.catalog import QUERIES
from paystrata.session import overriding
from paystrata.specs import load_spec
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_records,
    run_duckdb_sql,
)

pytestmark = pytest.mark.slow


@contextmanager
def losing_shuffle_output(spark, interval_seconds=0.7):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def drop_periodically():
        delay = interval_seconds
        while not stop_event.wait(delay):
            drop_shuffle_output()
            # Back off so that every stage eventually completes, even on a slow machine.
            delay *= 1.1

    drop_shuffle_output()
    fault_injector = threading.Thread(target=drop_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["silver_upi_status_upsert", "card_velocity", "stream_gold_upi_daily"]
)
def test_stage_recomputation_preserves_results(spark, extracts, name):
    with overriding(spark, LARGE_SCALE_CONF), losing_shuffle_output(spark):
        actual = collect_records(QUERIES[name](spark, str(extracts["awkward"])))
    assert_same_rows(actual, run_duckdb_sql(load_spec(name), extracts["awkward"]))
