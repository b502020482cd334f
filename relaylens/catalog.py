"""Signature-based discovery of the library's entry points, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("relaylens.jobs", "relaylens.queries", "relaylens.streaming")
# Maps streaming job parameter names to their source tables.
_STREAM_PARAMETER_TABLES = {
    "chunks": "relay_chunks",
    "connections": "relay_connections",
    "files": "profile_files",
    "logs": "relay_logs",
    "pings": "relay_pings",
    "reports": "ping_reports",
    "statements": "sql_statements",
}


def get_batch_jobs() -> dict[str, Job]:
    """Return the functions with signature ``(spark, data_dir, ...)``, keyed by name."""
    jobs = (
        job
        for job in _discover_functions()
        if _get_parameter_names(job)[:2] == ["spark", "data_dir"]
    )
    return {job.__name__: job for job in jobs}


def get_streaming_jobs() -> dict[str, Job]:
    """Return the functions with signature ``(stream, ..., run)``, keyed by name."""
    return {
        job.__name__: job for job in _discover_functions() if get_source_tables(job)
    }


def get_source_tables(job: Job) -> list[str]:
    """Return a streaming job's source tables, or an empty list for any other function."""
    param_names = _get_parameter_names(job)
    stream_params = (
        param_names[: param_names.index("run")] if "run" in param_names else []
    )
    tables = [_STREAM_PARAMETER_TABLES.get(name) for name in stream_params]
    return tables if all(tables) else []


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_duckdb_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job with default options, or None if SQL can't express it."""
    return _read_sql(job.__name__)


@cache
def _discover_functions() -> list[Job]:
    modules = [
        importlib.import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        )
    ]
    return [
        member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    ]


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _read_sql(name: str) -> str | None:
    """Read ``sql/<name>.sql``, expanding each ``${other}`` to the contents of ``<other>.sql``."""
    for package in _JOB_PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(r"\$\{(\w+)\}", lambda match: _read_sql(match[1]), template)
    return None
