"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter condition that uses it.
    Spark cannot push such a filter below a generator, so a single-row ``explode`` acts as an
    optimizer barrier. Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(expr))
