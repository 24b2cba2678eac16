"""Job discovery and reference SQL loading.

A job is a function named ``run_<name>(spark, data_dir, ...)``. If its result can be expressed in
plain SQL, the reference query is stored in ``sql/<name>.sql`` next to its module. These queries
target DuckDB, work at minute granularity and are not optimized; tests compare job output to them.
In a query, ``$name`` is a placeholder for the shared SQL file of that name in operators or sources.
"""

import importlib
import pkgutil
import string
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "metrics", "quality", "streaming", "models")
_SHARED_SQL_PACKAGES = ("operators", "sources")
_JOB_PREFIX = "run_"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"airtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``module``, keyed by name."""
    names = (name for name in vars(module) if name.startswith(_JOB_PREFIX))
    return {name.removeprefix(_JOB_PREFIX): getattr(module, name) for name in names}


def sql_definition(name: str) -> str | None:
    """Return a job's reference SQL as one statement over the input tables, or None if absent."""
    template = _load_sql_files(JOB_PACKAGES).get(name)
    return template and expand_shared_sql(template)


def expand_shared_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the matching shared SQL fragment."""
    return string.Template(sql).substitute(_load_sql_files(_SHARED_SQL_PACKAGES))


def _load_sql_files(package_names: Iterable[str]) -> dict[str, str]:
    sql_dirs = (resources.files("airtally") / name / "sql" for name in package_names)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
