"""Discovery of named queries and their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gaugeline import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every function in this package with signature `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))


def load_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none.

    The query's SQL file may use the views defined in `usable_rows.sql`.
    """
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            sql_file := resources.files(package) / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    views_file = resources.files(plans) / "usable_rows.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
