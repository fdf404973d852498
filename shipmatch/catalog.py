"""Report discovery: public ``(spark, data_dir)`` functions in ``plans`` and ``models`` can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shipmatch import models, plans


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    registry = {}
    for package in (plans, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and inspect.getfullargspec(function).args[
                    :2
                ] == ["spark", "data_dir"]:
                    registry[name] = function
    return dict(sorted(registry.items()))
