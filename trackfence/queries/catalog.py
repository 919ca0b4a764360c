"""Registry of the named queries and their DuckDB SQL equivalents."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trackfence.queries import (
    boundaries,
    checks,
    ecology,
    jobs,
    maps,
    previews,
    steps,
    streams,
)
from trackfence.queries.inputs import Folder

Query = Callable[[SparkSession, Folder], DataFrame]

_SQL_DIR = Path(__file__).parent / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            previews,
            boundaries,
            checks,
            maps,
            ecology,
            streams,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_sql() -> dict[str, str]:
    """Return a self-contained DuckDB statement for each query that has a SQL equivalent.

    A SQL file may select from any other file by name, including the shared fragments in ``sql/shared``.
    Each such reference is inlined as a subquery.
    """
    query_sql = _read_sql_files(_SQL_DIR)
    sql_by_name = query_sql | _read_sql_files(_SQL_DIR / "shared")
    reference_pattern = re.compile(rf"(?<=FROM |JOIN )(?:{'|'.join(sql_by_name)})\b")

    def inline_references(name: str) -> str:
        return reference_pattern.sub(
            lambda match: f"(\n{inline_references(match[0])})", sql_by_name[name]
        )

    return {name: inline_references(name) for name in query_sql}


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(folder.glob("*.sql"))
    }
