"""Helpers to avoid repeated expression evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reference its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. For a
    parsing expression, that costs far more than the filter itself. A generator blocks the pushdown.
    """
    return explode(array(expr))
