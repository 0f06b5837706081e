"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated only once per row. Use at most once per ``select``.

    Predicate pushdown inlines a projected expression into every filter condition, which repeats expensive parsing.
    The optimizer cannot push a filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(expression))
