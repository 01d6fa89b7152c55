"""Predefined queries over a folder containing the standard tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job give it a new
scratch directory on the cluster's shared storage and return the job's output. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import mailbox, mesh, records, sensors, series, traffic


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (traffic, records, mailbox, sensors, mesh, series)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
