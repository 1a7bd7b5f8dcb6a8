"""Job discovery. A job is a public function taking a SparkSession and an extracts directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "audits",
    "examples",
    "models",
    "plans",
    "reports",
    "sources",
    "streaming",
)


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A function is a job if its parameters start with `spark, data_dir`."""
    jobs = {}
    for package in (
        importlib.import_module(f"perigee.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
