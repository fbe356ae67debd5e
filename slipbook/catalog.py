"""Registry of named jobs and the reference SQL that specifies their results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = ("models", "plans", "sources", "streaming")
_JOBS: dict[str, Job] = {}


def job(func: Job) -> Job:
    """Register a function taking `(spark, data_dir, **options)` as a CLI job under its own name."""
    _JOBS[func.__name__] = func
    return func


def get_all_jobs() -> dict[str, Job]:
    """Discover all billing jobs and return them keyed by name, sorted by module."""
    for package in _JOB_PACKAGES:
        package_path = str(_PACKAGE_DIR / package)
        for module in pkgutil.walk_packages(
            [package_path], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def render_sql(name: str) -> str:
    """Render the DuckDB query for `name`, recursively expanding each `${other}` as a subquery."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template)
