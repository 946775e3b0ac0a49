"""Registry of the built-in jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from firmlink.plans import estimates, feeds, loads, models, records, reports, streams

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(loads, feeds, streams, records, reports, estimates, models)
