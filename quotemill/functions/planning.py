"""Helpers that control how the Spark optimizer handles an expression without changing its value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression everywhere
    the filter references it. It does not push a filter below a generator.
    """
    return explode(array(expr))


def constant_key(any_column: Column | str) -> Column:
    """Return a key of 0 for every row, so that keyed operations run on a single group.

    Spark would constant-fold a literal, leaving a join without a join key or a window without a partition key.
    """
    return F.hash(any_column).bitwiseAND(0)
