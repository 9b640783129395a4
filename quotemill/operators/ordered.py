"""Window functions and order statistics over groups that may be too large for one task.

A standard window sends a whole group to one task. These operators range-partition a large group into blocks
of similar size and evaluate a window per block. Each block needs little state from the preceding blocks:
their last few rows for a trailing frame, or their sums for a running total. Sampling only determines the
block boundaries; every row is processed, and the result does not depend on the boundaries.

In all functions, `order` lists ascending sort expressions that must have no ties within a group, and null keys
form their own group. `rows` is scanned several times, so it should be read from storage or materialized.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions.planning import constant_key
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import materialize

MIN_BLOCK_ROWS = 8192
# Caps the size of the broadcast boundary and offset tables: each has at most two entries per block.
MAX_BLOCKS = 16384
BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 32

_GROUP = "_group"
_POSITION = "_position"
_BLOCK = "_block"
_IS_CUT = "_is_cut"

type Order = Sequence[Column | str]


def with_trailing_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `columns` that use at most `lookback` preceding rows within a group."""
    if lookback > SAMPLES_PER_BLOCK:
        raise ValueError(f"a frame can reach at most {SAMPLES_PER_BLOCK} rows back")
    partitioned = _assign_blocks(rows, keys, order)
    if partitioned is None:
        return rows.withColumns(
            dict(columns(Window.partitionBy(*keys).orderBy(*order)))
        )

    block_window = Window.partitionBy(*keys, _BLOCK)
    reverse_row_number = row_number().over(block_window.orderBy(*map(desc, order)))
    # Every block except the last has at least SAMPLES_PER_BLOCK rows, so a frame spans at most two blocks.
    overlap = (
        partitioned.filter(_IS_CUT)
        .withColumn("_from_end", reverse_row_number)
        .filter(col("_from_end") <= lookback)
    )
    with_overlap = partitioned.unionByName(
        overlap.withColumn(_BLOCK, col(_BLOCK) + 1), allowMissingColumns=True
    )
    window_cols = dict(columns(block_window.orderBy(*order)))
    return (
        with_overlap.withColumns(window_cols)
        .filter(isnull("_from_end"))
        .select(*rows.columns, *window_cols)
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total (`<name>_so_far`) and a group total (`<name>_total`) for each non-null amount."""
    partitioned = _assign_blocks(rows, keys, order)
    if partitioned is None:
        return rows.withColumns(_totals_within_block(keys, order, amounts))
    with_offsets = partitioned.join(
        broadcast(_compute_block_offsets(partitioned, amounts)),
        [_GROUP, _BLOCK],
        "left",
    )
    return with_offsets.select(*rows.columns, *_totals_across_blocks(order, amounts))


def with_running_max(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column `name` with the running maximum of `value` in each group, including the current row."""

    def running_max(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    partitioned = _assign_blocks(rows, keys, order)
    if partitioned is None:
        return rows.withColumn(name, running_max(*keys))
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = (
        partitioned.filter(_IS_CUT)
        .groupBy(_GROUP, _BLOCK)
        .agg(F.max(value).alias("_inside"))
    )
    preceding_max = block_max.select(
        _GROUP, _BLOCK, F.max("_inside").over(preceding_window).alias("_before")
    )
    with_preceding_max = partitioned.join(
        broadcast(preceding_max), [_GROUP, _BLOCK], "left"
    )
    return with_preceding_max.select(
        *rows.columns, greatest("_before", running_max(_GROUP, _BLOCK)).alias(name)
    )


def rows_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return exact order statistics: the rows at the 1-based `ranks(n)` of each group of n rows.

    Adds `pick`, the index of the rank in that list, and `n_total`. Blocks that contain none of the ranks are
    counted but neither shuffled nor sorted.
    """
    count_exprs = {"n": lit(1)}
    partitioned = _assign_blocks(rows, keys, order)
    if partitioned is None:
        ranked = rows.withColumns(_totals_within_block(keys, order, count_exprs))
    else:
        block_start = col("_n_before")
        block_end = col("_n_before") + col("_n_inside")
        contains_rank = exists(
            array(*ranks(col("_n_all"))),
            lambda rank: (rank > block_start) & (rank <= block_end),
        )
        offsets = _compute_block_offsets(partitioned, count_exprs).withColumn(
            "_holds_rank", contains_rank
        )
        ranked = (
            partitioned.join(broadcast(offsets), [_GROUP, _BLOCK], "left")
            .filter(~col(_IS_CUT) | col("_holds_rank"))
            .select(*rows.columns, *_totals_across_blocks(order, count_exprs))
        )
    return (
        ranked.select(
            "*", posexplode(array(*ranks(col("n_total")))).alias("pick", "_rank")
        )
        .filter(col("_rank") == col("n_so_far"))
        .select(*rows.columns, "pick", "n_total")
    )


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, identity: str
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, omitting all-null groups. `identity` breaks ties."""

    def median_ranks(n: Column) -> list[Column]:
        return [floor((n + 1) / 2), floor(n / 2) + 1]

    non_null_rows = rows.filter(isnotnull(value)).select(*keys, value, identity)
    median_rows = rows_at_ranks(non_null_rows, keys, [value, identity], median_ranks)
    return median_rows.groupBy(*keys).agg(avg(value).alias("median"))


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame | None:
    """Assign each row a block index within its group, or return None if every group fits in one block."""
    n_rows = rows.count()
    target_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    n_blocks = min(target_blocks, math.ceil(n_rows / MIN_BLOCK_ROWS))
    if n_blocks < 2:
        return None

    # Nulls compare equal inside a struct, which makes joins on the group key null-safe.
    group_key = struct(*keys) if keys else constant_key(order[0])
    keyed_rows = rows.withColumns({_GROUP: group_key, _POSITION: struct(*order)})
    # Checkpoint the sample so that every branch of the plan and every retried task sees the same boundaries.
    boundaries = materialize(_sample_block_boundaries(keyed_rows, n_rows, n_blocks))
    max_boundaries = max(
        (
            n_boundaries
            for (n_boundaries,) in boundaries.select(size("_cuts")).collect()
        ),
        default=0,
    )
    if not max_boundaries:
        return None

    partitioned = keyed_rows.join(broadcast(boundaries), _GROUP, "left").withColumn(
        _BLOCK, lit(0)
    )
    # Binary search for the number of boundaries before the row, using one projection per step.
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        is_after_boundary = get("_cuts", col(_BLOCK) + (step - 1)) < col(_POSITION)
        partitioned = partitioned.withColumn(
            _BLOCK, col(_BLOCK) + when(is_after_boundary, step).otherwise(0)
        )
    return partitioned.withColumn(_IS_CUT, isnotnull("_cuts")).drop("_cuts", _POSITION)


def _sample_block_boundaries(
    keyed_rows: DataFrame, n_rows: int, n_blocks: int
) -> DataFrame:
    """Sample sorted, inclusive block upper bounds for each group that is larger than one block."""
    n_samples = n_blocks * SAMPLES_PER_BLOCK
    sorted_positions = sort_array(collect_list(_POSITION))
    return (
        keyed_rows.select(_GROUP, _POSITION)
        .sample(min(1.0, n_samples / n_rows), seed=0)
        .limit(2 * n_samples)
        .groupBy(_GROUP)
        .agg(
            F.filter(
                sorted_positions, lambda _, i: (i + 1) % SAMPLES_PER_BLOCK == 0
            ).alias("_cuts")
        )
        .filter(size("_cuts") > 0)
    )


def _compute_block_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """For each block of a split group, sum each amount over the block, the preceding blocks and the whole group."""
    window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = (
        F.sum(amount).alias(f"_{name}_inside") for name, amount in amounts.items()
    )
    offsets = {}
    for name in amounts:
        offsets[f"_{name}_before"] = zeroifnull(
            F.sum(f"_{name}_inside").over(preceding_window)
        )
        offsets[f"_{name}_all"] = F.sum(f"_{name}_inside").over(full_window)
    return (
        partitioned.filter(_IS_CUT)
        .groupBy(_GROUP, _BLOCK)
        .agg(*block_sums)
        .withColumns(offsets)
    )


def _totals_within_block(
    keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    """Build the `with_running_totals` columns using standard windows, for groups known to fit in one block."""
    window = Window.partitionBy(*(keys or [constant_key(order[0])])).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, amount in amounts.items():
        columns[f"{name}_so_far"] = F.sum(amount).over(running_window)
        columns[f"{name}_total"] = F.sum(amount).over(full_window)
    return columns


def _totals_across_blocks(order: Order, amounts: Mapping[str, Column]) -> list[Column]:
    """Build running and group totals from per-block windows, applying block offsets for split groups."""
    block_totals = _totals_within_block([_GROUP, _BLOCK], order, amounts)
    columns = []
    for name in amounts:
        running_col = f"{name}_so_far"
        total_col = f"{name}_total"
        columns.append(
            (zeroifnull(f"_{name}_before") + block_totals[running_col]).alias(
                running_col
            )
        )
        columns.append(
            coalesce(f"_{name}_all", block_totals[total_col]).alias(total_col)
        )
    return columns
