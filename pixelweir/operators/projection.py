"""Projections that prevent expensive columns from being evaluated twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating them.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions. Spark cannot
    do this with generator output, so the columns are emitted by a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
