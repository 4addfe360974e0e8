"""Job discovery by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from quayside import jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions taking `spark` and `data_dir` in the job subpackages, excluding `inputs` modules."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        package, _, module_name = module_info.name.rpartition(".")
        if package == jobs.__name__ or module_name == "inputs":
            continue
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def read_expected_sql(job: Job) -> str | None:
    """Read the DuckDB query for a job's expected result over the source tables, if one is next to its module."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
