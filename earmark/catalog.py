"""Query discovery and lookup by name, used by the CLI and tests."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from earmark import plans, streaming

_QUERY_PARAMETERS = ["spark", "source", "scope"]


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions in ``plans`` and ``streaming`` that take ``(spark, source, scope, ...)``, keyed by name."""
    queries_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and parameters(function)[:3] == _QUERY_PARAMETERS
                ):
                    queries_by_name[name] = function
    return queries_by_name


def parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
