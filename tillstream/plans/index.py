"""Discover named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    audits,
    cleaning,
    ingest,
    learning,
    live,
    monitoring,
    shop,
    storage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (ingest, cleaning, storage, monitoring, audits, shop, live, learning)

_SQL_FOLDER = files("tillstream.plans") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(name: str) -> str | None:
    """Load the DuckDB SQL that produces a named query's expected rows from the dataset's tables.

    Returns None for approximate, model-based and timing-dependent queries, which have no such SQL.
    """
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` with the shared statement of that name, as a subquery."""

    def render_subquery(placeholder: re.Match) -> str:
        shared_sql = (_SQL_FOLDER / "shared" / f"{placeholder[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{expand_sql(shared_sql)})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, sql)
