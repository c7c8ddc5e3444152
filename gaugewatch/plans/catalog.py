"""Discover the named queries and look up their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingestion",
    "training",
    "scoring",
    "monitoring",
    "incidents",
    "evaluation",
    "quality",
    "upkeep",
    "steps",
)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "folder"] and not function.__name__.startswith("_")


def queries() -> dict[str, Query]:
    """Return the query modules' public functions that require only ``spark`` and ``folder``, keyed by name."""
    modules = (
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
