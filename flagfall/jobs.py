"""Job discovery by naming convention."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every `run_<name>(spark, data_dir)` function in the library, keyed by `<name>`."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = member
    return dict(sorted(jobs.items()))
