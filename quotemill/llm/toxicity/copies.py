"""Sample weights that make each group of duplicate texts count as a single example."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from quotemill.llm.near_duplicates import near_duplicate_groups
from quotemill.operators.joins import broadcast_if_small, lookup


def with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add two weight columns to `examples` (doc_id, text, label, drawn). `doc_id` must be unique.

    Within each group of exact or near duplicates, `labelled_weight` sums to 1 per label and `drawn_weight` sums to 1
    over the sampled rows. Duplicates are downweighted rather than dropped, so words that differ between them still count.
    """
    groups = near_duplicate_groups(examples).select("doc_id", "component_id")
    members = examples.select("doc_id", "label", "drawn").join(groups, "doc_id")
    group_sizes = members.groupBy("component_id").agg(
        count_if(col("label") == 0).alias("n_clean"),
        count_if(col("label") == 1).alias("n_toxic"),
        count_if("drawn").alias("n_drawn"),
    )
    duplicates = lookup(
        members,
        group_sizes.filter(greatest("n_clean", "n_toxic", "n_drawn") > 1),
        ["component_id"],
    )
    n_same_label = (
        when(col("label") == 1, col("n_toxic"))
        .otherwise(col("n_clean"))
        .alias("n_alike")
    )
    return examples.join(
        broadcast_if_small(duplicates.select("doc_id", n_same_label, "n_drawn")),
        "doc_id",
        "left",
    ).select(
        *examples.columns,
        (1 / greatest("n_alike", lit(1))).alias("labelled_weight"),
        (1 / greatest("n_drawn", lit(1))).alias("drawn_weight"),
    )
