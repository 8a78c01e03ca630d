"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` and move them to the end of the schema.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    term of the predicate, which would parse a payload three or four times. Filters on generator
    output are not pushed down, so the columns are passed through a single-row generator.
    """
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({quoted_cols})", f"inline(array(struct({quoted_cols})))"
    )
