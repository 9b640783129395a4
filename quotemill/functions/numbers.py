"""Price arithmetic. Undefined results are null and never raise an error, regardless of ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    covar_pop,
    isnotnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from `base`, or null if either operand is null or `base` is zero."""
    return try_divide(value - base, base)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def positive_or_null(col_name: str) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    return when(col(col_name) > 0, col(col_name))


def gain(change: Column) -> Column:
    """Return `change` if it is positive, otherwise 0 (including for null)."""
    return when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the absolute value of `change` if it is negative, otherwise 0 (including for null)."""
    return gain(-change)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the relative strength index (RSI), from 0 to 100. A series with no losses scores 100, even if flat."""
    return 100 - ratio_or_zero(lit(100.0), 1 + try_divide(avg_gain, avg_loss))


def move(price: Column, next_price: Column) -> Column:
    """Return 1 for a price increase, 0 for a decrease, and null if the prices are equal or either is null."""
    return when(next_price != price, (next_price > price).cast("int"))


def direction_label(price: Column, next_price: Column) -> Column:
    """Return the result of `move`, with -1 in place of null when `next_price` is not null."""
    return when(next_price.isNotNull(), coalesce(move(price, next_price), lit(-1)))


def count_non_null(col_names: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return sum(isnotnull(col_name).cast("int") for col_name in col_names)


def array_sum(values: Column | str) -> Column:
    """Sum an array of non-null doubles, returning 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has more than one distinct value. A computed variance is too imprecise for this."""
    return F.min(col_name) < F.max(col_name)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns over a group, or null if either is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
