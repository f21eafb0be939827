"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-element generator. Use it as a top-level column in a ``select``.

    Predicate pushdown inlines projected expressions into filters, so an expression that is both
    filtered on and selected would run twice. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))
