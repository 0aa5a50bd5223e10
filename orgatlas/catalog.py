"""Discover the jobs defined in the `orgatlas.jobs` modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from orgatlas import jobs

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name and in module order."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.ispkg or module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            is_defined_in_module = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_defined_in_module and not name.startswith("_"):
                jobs_by_name[name] = member
    return jobs_by_name
