"""Look up the library's queries and their reference SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "mining",
    "sketches",
    "models",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of all ``queries`` modules, by name."""
    registry = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"shoptrail.{package}.queries")
        for name, func in vars(module).items():
            is_module_function = (
                inspect.isfunction(func) and func.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = func
    return registry


def load_sql_definition(name: str) -> str | None:
    """Load the DuckDB SQL in ``<package>/sql/<name>.sql``, or return None if it does not exist.

    These statements define a query's expected result and favour clarity over scalability.
    """
    for package in ("operators", *QUERY_PACKAGES):
        sql_file = resources.files(f"shoptrail.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_placeholders(sql_file.read_text(encoding="utf-8"))
    return None


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named SQL definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", _included, sql)


def _included(placeholder: re.Match) -> str:
    statement = load_sql_definition(placeholder[1])
    if statement is None:
        raise KeyError(f"no SQL file is named {placeholder[1]}")
    return f"(\n{statement})"
