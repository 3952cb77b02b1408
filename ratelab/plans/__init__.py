"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the tables of ``ratelab.sources.tables``. A query that runs a job gives it
a new directory under ``spark.checkpoint.dir``, then reads back and returns the job's output.

Each module has a ``_sql`` counterpart with equivalent DuckDB reference queries, written
independently of the Spark plans. The tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "storage",
    "verification",
    "forecasting",
    "modelling",
    "markets",
    "live",
    "steps",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in _discover_queries(topic).items()
    }


def statements() -> dict[str, str]:
    """Return the DuckDB reference SQL by query name, omitting queries that have none."""
    sql_by_name = {}
    for topic in TOPICS:
        module = import_module(f"{__name__}.{topic}_sql")
        sql_by_name |= {
            name: getattr(module, name.upper(), None)
            for name in _discover_queries(topic)
        }
    return {name: sql for name, sql in sql_by_name.items() if sql is not None}


def _discover_queries(topic: str) -> dict[str, Query]:
    module = import_module(f"{__name__}.{topic}")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
