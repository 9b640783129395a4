"""The coin dimension: attribute history and entity resolution for ids that refer to the same asset."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    translate,
    trim,
)

from quotemill.marts.staging import coin_window
from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup
from quotemill.sources.scratch import materialize

ATTRIBUTES = ("symbol", "name", "image__small")


def build_attribute_history(panel: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a coin's consecutive rows with identical attributes into one version."""
    window = coin_window()
    attributes = struct(*ATTRIBUTES)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = panel.withColumns(
        {
            "starts_version": ~attributes.eqNullSafe(lag(attributes).over(window)),
            "position": row_number().over(window),
            "end_position": count("*").over(unbounded_window) + 1,
        }
    ).filter("starts_version")
    valid_to = lead("report_date").over(window)
    return version_starts.select(
        "coin_id",
        row_number().over(window).alias("version"),
        *ATTRIBUTES,
        col("report_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (
            coalesce(lead("position").over(window), "end_position") - col("position")
        ).alias("n_days"),
    )


def build_identity_groups(raw: DataFrame) -> DataFrame:
    """Group ids that ever shared a name (ignoring ASCII case and surrounding spaces) or an image.

    Each id is linked only to the minimum id with the same match key. This gives the same connected components
    as linking all pairs, with one edge per id and key, even if a third of all coins share a placeholder image.
    """
    normalized_name = translate(
        trim("name"), string.ascii_uppercase, string.ascii_lowercase
    )
    attributes = materialize(
        raw.filter(isnotnull("id")).select("id", "name", "image__small").distinct()
    )
    match_keys = attributes.select(
        "id", posexplode(array(normalized_name, "image__small")).alias("kind", "mark")
    )
    match_keys = match_keys.filter(col("mark") != "")
    id_bounds = match_keys.groupBy("kind", "mark").agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    matches = lookup(
        match_keys, id_bounds.filter(col("a") != col("last")), ["kind", "mark"]
    )
    components = connected_components(matches.select("a", col("id").alias("b")))
    return (
        attributes.select(col("id").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("coin_id"),
            coalesce("component", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
