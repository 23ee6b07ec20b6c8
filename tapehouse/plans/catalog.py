"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapehouse import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public DataFrame-returning functions defined in the ``queries`` modules, keyed by name."""
    plans_by_name = {}
    for subpackage in (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ):
        module = importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                plans_by_name[name] = function
    return plans_by_name
