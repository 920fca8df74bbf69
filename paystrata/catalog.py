"""Registry of all queries that can run on an extract, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paystrata.fraud import queries as fraud
from paystrata.models import queries as models
from paystrata.plans import queries as plans
from paystrata.quality import queries as quality
from paystrata.reports import queries as reports
from paystrata.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, quality, reports, fraud, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
