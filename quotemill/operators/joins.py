"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quotemill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-value overhead in a broadcast hash table, excluding variable-length content.
_BYTES_PER_VALUE = 48

ROWS_PER_SALT = 256
# Caps the broadcast list of salted keys. Any remaining keys are joined without salting.
MAX_HOT_KEYS = 4096

# Maximum size of a broadcast Bloom filter, in 64-bit words. More keys per word means more false positives.
BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize `table` and add a broadcast hint if its estimated size is within MAX_BROADCAST_BYTES.

    Adaptive query execution (AQE) only learns the size after it has started shuffling the other side of a join.
    Estimating it up front avoids shuffling a wide table. An oversized table falls back to a shuffle join, and
    an empty one lets Spark eliminate the join from the plan.
    """
    materialized = materialize(table)
    size_bytes = materialized.agg(
        F.sum(sum(map(_estimate_size_bytes, materialized.schema)))
    ).first()[0]
    if size_bytes is None:
        return materialized.limit(0)
    return (
        broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to an aggregated `table` that has one row per key.

    AQE broadcasts the table if it is small and splits skewed partitions otherwise, but it can only split
    them when both sides come directly from a shuffle. Spark reuses the partitioning of an aggregate on the
    join key, which prevents that. The rebalance hint forces a new shuffle.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)


def with_bloom_filter_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`, which is true for all `rows` whose `keys` occur in `table`, plus a few false positives.

    Key types must match on both sides. Probing the Bloom filter does not shuffle `rows`, so only the flagged
    rows need to be shuffled for the exact join.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 12), lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *rows.columns, (zeroifnull("_bits").bitwiseAND(mask) == mask).alias("may_match")
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, count_source: DataFrame | None = None
) -> DataFrame:
    """Inner-join narrow, potentially skewed `rows` to a `table` with a large amount of data per key.

    AQE detects skew from the size of a join's input, so it misses skew that only appears in the output.
    This salts the most frequent keys in `rows` and replicates the matching rows of `table` for each salt.
    Keys are counted in `rows` by default. Pass `count_source` if it has the same keys and is cheaper to rescan.
    """
    source = rows if count_source is None else count_source
    salt_counts = source.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*source.columns), n_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def _estimate_size_bytes(field: StructField) -> Column:
    """Estimate an upper bound on the size of a value in bytes.

    JSON length is multiplied by four because a nested number takes eight bytes in a row and at least two as JSON.
    """
    match field.dataType:
        case StringType() | BinaryType():
            content_bytes = octet_length(field.name)
        case ArrayType() | MapType() | StructType():
            content_bytes = 4 * octet_length(to_json(field.name)).cast("long")
        case _:
            content_bytes = lit(0)
    return zeroifnull(content_bytes) + _BYTES_PER_VALUE
