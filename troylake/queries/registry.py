"""Registry of predefined queries by name, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from troylake.queries import (
    dashboard,
    ingestion,
    learning,
    marts,
    quality,
    raw,
    research,
    series,
    staging,
    streams,
)

QUERY_MODULES = (
    ingestion,
    raw,
    staging,
    marts,
    quality,
    dashboard,
    series,
    research,
    learning,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


@cache
def plain_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if SQL can't express its result.

    The statements read the input tables and favour clarity over performance. The tests validate
    the queries against them.
    """
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    return (
        expand_sql_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def expand_sql_includes(statement: str) -> str:
    """Replace each ``{name}`` placeholder with the statement in ``name.sql`` as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{plain_sql(match[1])})", statement
    )
