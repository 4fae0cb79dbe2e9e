"""Registry of jobs that can be run by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ["plans", "quality", "analysis", "learning", "streaming"]

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, source, ...)`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in JOB_PACKAGES:
        package = import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            import_module(module.name)
    return dict(sorted(_job_registry.items()))
