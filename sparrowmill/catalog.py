"""Query discovery. A query takes a session and a directory of Parquet tables, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparrowmill import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the job modules' public ``f(spark, data_dir) -> DataFrame`` functions, excluding ``stored_*`` inputs."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def get_description(function: Callable) -> str:
    """Return the first line of a query's or job's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith(("_", "stored_"))
    )
