"""Helpers that prevent repeated evaluation of expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, transform


def with_columns_evaluated_once(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add columns from Column expressions or SQL strings, evaluating each once per row.

    Catalyst inlines a projected column's expression at every reference in a filter, which compounds
    across chained transformations. Generator output is not inlined.
    """
    fields = [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]
    return df.select("*", inline(array(struct(*fields))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element lambda evaluation."""
    return transform(array(value), body)[0]
