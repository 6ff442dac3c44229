"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    subpackages = (
        module.name for module in iter_modules([str(_PLANS_DIR)]) if module.ispkg
    )
    modules = (
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the SQL file paths from all subpackages, keyed by file stem."""
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def render_duckdb_sql(path: Path) -> str:
    """Render a SQL file as a single statement over views named after the tables.

    Each `${name}` placeholder is recursively replaced with that file as a subquery. Reusable fragments
    document which CTEs they expect the including file to define in its `WITH` clause.
    """
    sql_files = discover_sql_files()

    def expand(file: Path) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand(sql_files[match[1]])})",
            file.read_text(),
        )

    return expand(path)
