"""Discover the jobs that run on a directory of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcast import plans, streaming


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``plans`` and ``streaming`` functions that take ``(spark, tables_dir, ...)``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "tables_dir"] and not name.startswith(
                    "_"
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
