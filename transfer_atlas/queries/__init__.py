"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query reads its input tables from ``data_dir`` and uses the default settings. Queries that
write output also take an ``output_dir``, which defaults to a new path under the shared folder.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by query name."""
    modules = [
        m.name for m in pkgutil.iter_modules(__path__, f"{__name__}.") if not m.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
