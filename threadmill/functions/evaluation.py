"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns and prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projected expression into every filter that references it, but cannot
    push a filter below a generator whose output it uses. A single-row generator therefore acts as a barrier.
    The values are computed before the generator, because only a projection makes full use of code generation.
    """
    packed = df.withColumn(
        "_once", F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return packed.selectExpr("* EXCEPT (_once)", "inline(array(_once))")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. This also works inside a ``when``."""
    return F.get(F.transform(F.array(value), body), 0)
