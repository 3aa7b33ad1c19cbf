"""Registry of named queries, built from the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repurchase.analytics import queries as analytics
from repurchase.ingest import queries as ingest
from repurchase.marketing import queries as marketing
from repurchase.mart import queries as mart
from repurchase.models import queries as models
from repurchase.plans import queries as plans
from repurchase.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the source tables directory."""
    return {
        name: function
        for module in (ingest, mart, models, marketing, analytics, streaming, plans)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
