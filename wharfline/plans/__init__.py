"""Entry points that run each job and report on a snapshot: ``plan(spark, data_dir) -> DataFrame``.

A snapshot holds the shop's data as Parquet tables (see ``wharfline.sources.snapshot``). Plans
treat it as read-only and write their output to a new scratch directory. They do register tables
in the session catalog, so run them in a session that is not being used for a lake.

Each module has a companion ``_sql`` module with independent reference queries in DuckDB SQL, and
the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "loading",
    "tables",
    "sales",
    "orders",
    "customers",
    "messages",
    "documents",
    "streams",
)


def get_all_plans() -> dict[str, Plan]:
    """Every plan by its name, such as ``sales.revenue_by_country``."""
    modules = {topic: import_module(f"{__name__}.{topic}") for topic in _TOPICS}
    return {
        f"{topic}.{name}": function
        for topic, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
