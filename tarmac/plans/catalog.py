"""Discovery of named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac import plans

_HELPER_MODULES = ("catalog", "inputs")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    queries = {}
    for _, module_name, _ in pkgutil.iter_modules(plans.__path__):
        if module_name not in _HELPER_MODULES and not module_name.endswith("_sql"):
            module = importlib.import_module(f"{plans.__name__}.{module_name}")
            for query_name, query in inspect.getmembers(module, inspect.isfunction):
                if query.__module__ == module.__name__ and not query_name.startswith(
                    "_"
                ):
                    queries[query_name] = query
    return queries
