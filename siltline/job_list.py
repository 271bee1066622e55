"""Discovery of the built-in jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "siltline.jobs",
    "siltline.reports",
    "siltline.analytics",
    "siltline.streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function in the job packages with the signature ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
