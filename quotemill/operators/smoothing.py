"""Exponential moving averages using window functions, without Python UDFs or history truncation."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
)

# Upper bound on the weights within a block of rows, well below the maximum value of a double.
MAX_WEIGHT = 1e60


def with_exponential_averages(
    rows: DataFrame, key: str, order: str, averages: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add an EMA column for each `name: (non-null source column, alpha)` entry, where 0 < alpha < 1.

    For each key, the average is seeded with the first value and then follows y = alpha*x + (1-alpha)*y.
    The unrolled recurrence is a cumulative sum with growing weights, which would overflow on a long series.
    To avoid this, the sum restarts for each block of rows (years of data at typical spans), and the decayed
    final values of all previous blocks are carried over.
    """
    min_decay_factor = 1 - max(alpha for _, alpha in averages.values())
    block_size = math.floor(math.log(MAX_WEIGHT, 1 / min_decay_factor))
    index = col("_index")
    offset = index % block_size

    series_window = Window.partitionBy(key).orderBy(order)
    block_window = (
        Window.partitionBy(key, "_stretch")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_block_ema(source: str, alpha: float) -> Column:
        decay = F.pow(lit(1 - alpha), offset)
        weight = when(index == 0, 1.0).otherwise(alpha)
        return F.sum(weight * col(source) / decay).over(block_window) * decay

    def collect_previous_block_ends(name: str) -> Column:
        return collect_list(when(offset == block_size - 1, col(name))).over(
            preceding_window
        )

    def compute_carryover(name: str, alpha: float) -> Column:
        block_decay = (1 - alpha) ** block_size
        carryover = aggregate(
            f"_ends_{name}", lit(0.0), lambda acc, x: acc * block_decay + x
        )
        return carryover * F.pow(lit(1 - alpha), offset + 1)

    return (
        rows.withColumn("_index", row_number().over(series_window) - 1)
        .withColumn("_stretch", floor(index / block_size))
        .withColumns(
            {
                name: compute_block_ema(source, alpha)
                for name, (source, alpha) in averages.items()
            }
        )
        .withColumns(
            {f"_ends_{name}": collect_previous_block_ends(name) for name in averages}
        )
        .withColumns(
            {
                name: col(name) + compute_carryover(name, alpha)
                for name, (_, alpha) in averages.items()
            }
        )
        .select(*rows.columns, *averages)
    )
