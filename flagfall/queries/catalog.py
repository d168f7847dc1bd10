"""Look up jobs and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from flagfall.queries import (
    analytics,
    control,
    layers,
    models,
    profiles,
    quality,
    runs,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("flagfall.queries") / "sql"


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in (
            layers,
            runs,
            control,
            profiles,
            quality,
            analytics,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL that computes a job's result directly from the input tables, registered as views.

    The SQL omits run-dependent columns, such as load timestamps, and is exact where the job approximates.
    """
    return with_shared_views(_read_sql(name))


def with_shared_views(query: str) -> str:
    """Wrap ``query`` in a single statement that defines the shared views, such as ``trips`` and ``fact``."""
    return f"{_read_sql('shared_views')}SELECT * FROM (\n{query})"


def _read_sql(stem: str) -> str:
    return (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
