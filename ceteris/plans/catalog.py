"""Registry of jobs and their equivalent SQL queries, keyed by job name."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PLANS_DIR = Path(__file__).parent
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for module in pkgutil.walk_packages([str(_PLANS_DIR)], f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_sql_statements() -> dict[str, str]:
    """Load the jobs' equivalent DuckDB queries over the input tables, keyed by job name.

    A ``{{name}}`` placeholder in a file expands to the statement in ``name.sql`` as a subquery.
    """
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({render_sql(match[1])})", templates[name]
        )

    return {name: render_sql(name) for name in all_jobs() if name in templates}
