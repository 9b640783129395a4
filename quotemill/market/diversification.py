"""Diversification of coin lists, measured by the pairwise correlation of daily returns within each list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quotemill.functions.numbers import correlation
from quotemill.ingest.lists import explode_coin_lists
from quotemill.market.relations import MIN_DAYS, build_return_series
from quotemill.operators.joins import lookup, salted_join
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import materialize

# Target number of coins per tile. A task cross-joins the coins of two tiles from the same list.
TILE_COINS = 128

_TILE_PAIR = ("list_id", "low_tile", "high_tile")


def compute_list_correlations(panel: DataFrame, coin_lists: DataFrame) -> DataFrame:
    """Compute the daily return correlation and the number of shared lists for each pair of coins that share a list.

    The output is pairwise, so generating the pairs is unavoidable. They are built from ids alone, and each is
    correlated once, however many lists contain it. A pair's days are aggregated in the task that holds both series.
    """
    series = materialize(build_return_series(panel, MIN_DAYS))
    pairs = materialize(
        _generate_coin_pairs(
            explode_coin_lists(coin_lists).join(series, "coin_id", "left_semi")
        )
    )
    with_returns_a = salted_join(pairs, series.toDF("coin_a", "returns_a"), "coin_a")
    aligned_returns = map_zip_with(
        "returns_a", "returns_b", lambda _, a, b: struct(a.alias("a"), b.alias("b"))
    )
    return (
        with_returns_a.join(series.toDF("coin_b", "returns_b"), "coin_b")
        .select(*pairs.columns, inline(map_values(aligned_returns)))
        .filter(isnotnull("a") & isnotnull("b"))
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n_days"), correlation("a", "b").alias("correlation"))
        .filter(col("n_days") >= MIN_DAYS)
    )


def _generate_coin_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct coin pairs with `n_lists`. Long lists are split into tiles to spread tile pairs across tasks."""
    entries = materialize(entries)
    tile_counts = entries.groupBy("list_id").agg(
        ceil(count("*") / TILE_COINS).alias("n_tiles")
    )
    return (
        lookup(entries, tile_counts, ["list_id"])
        .withColumn("tile", pmod(xxhash64("coin_id"), col("n_tiles")))
        .withColumn("other_tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
        # Pair generation is expensive relative to its input size, so AQE must not coalesce these partitions.
        .repartition(get_shuffle_partitions(entries.sparkSession), *_TILE_PAIR)
        .groupBy(*_TILE_PAIR)
        .agg(
            _collect_tile_coins("low_tile").alias("lows"),
            _collect_tile_coins("high_tile").alias("highs"),
        )
        .withColumn("low", explode("lows"))
        .withColumn("high", explode("highs"))
        .filter((col("low_tile") < col("high_tile")) | (col("low") < col("high")))
        .groupBy(
            least("low", "high").alias("coin_a"),
            greatest("low", "high").alias("coin_b"),
        )
        .agg(count("*").alias("n_lists"))
    )


def _collect_tile_coins(tile_column: str) -> Column:
    """Return an aggregate expression that collects the coin ids of the tile given by `tile_column`."""
    return collect_list(when(col("tile") == col(tile_column), col("coin_id")))
