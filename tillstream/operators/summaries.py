"""Compute a fixed set of summary rows in a single pass over a table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates, even if the input is empty."""
    structs = (
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
