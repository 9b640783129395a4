"""Helpers for the configured coin lists, including validation of entries that silently fail to load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, isnotnull, isnull, lit, trim, when

from quotemill.operators.joins import lookup
from quotemill.sources.scratch import materialize

LIST_ENTRY = ["list_id", "coin_id"]


def explode_coin_lists(coin_lists: DataFrame) -> DataFrame:
    """Return the distinct, non-null coins in each list."""
    return coin_lists.filter(isnotnull("coin_id")).select(*LIST_ENTRY).distinct()


def find_invalid_entries(coin_lists: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the list entries that contribute no data, each labeled with the first matching `problem`.

    An entry is 'blank' if it has no id and 'repeated' if it duplicates an earlier slot in its list. A coin that
    was never loaded is 'misspelt' if a loaded id (the `suggestion`) differs only in case, accents or leading
    and trailing spaces, and 'unknown' otherwise.
    """
    loaded_ids = materialize(raw.select(col("id").alias("coin_id")).dropna().distinct())
    suggestions = loaded_ids.groupBy(_normalized_coin_id().alias("spelling")).agg(
        F.min("coin_id").alias("suggestion")
    )
    first_slots = coin_lists.groupBy(*LIST_ENTRY).agg(F.min("slot").alias("first_slot"))
    problem = (
        when(isnull("coin_id") | (trim("coin_id") == ""), "blank")
        .when(col("slot") > col("first_slot"), "repeated")
        .when(isnull("is_loaded") & isnotnull("suggestion"), "misspelt")
        .when(isnull("is_loaded"), "unknown")
    )
    return (
        lookup(coin_lists, first_slots, LIST_ENTRY, "left")
        .join(loaded_ids.withColumn("is_loaded", lit(True)), "coin_id", "left")
        .withColumn("spelling", _normalized_coin_id())
        .transform(lookup, suggestions, ["spelling"], "left")
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .withColumn("suggestion", when(col("problem") == "misspelt", col("suggestion")))
        .select("list_id", "slot", "coin_id", "problem", "suggestion")
    )


def _normalized_coin_id() -> Column:
    return collate(trim("coin_id"), "UNICODE_CI_AI")
