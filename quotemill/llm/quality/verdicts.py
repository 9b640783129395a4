"""Apply calibrated quality rules to documents in a single pass without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from quotemill.llm.batches import map_texts
from quotemill.llm.documents import sanitize_text
from quotemill.llm.quality.calibration import Calibration
from quotemill.llm.quality.signals import COUNTS_SCHEMA, base_failed, measure


def quality_verdicts(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return `doc_id`, text metrics, `base_failed`, the calibrated `failed_rule` (if any) and `kept` for each row.

    Null or empty text has no words and fails the base rule. Null or unknown strata fall back to the pooled rules.
    Values equal to a threshold pass, and duplicate rows get the same result. Texts are never truncated, extra columns
    are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, docs["doc_id"], calibration)


def drop_low_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Filter `docs` to the rows that `quality_verdicts` marks as `kept`."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), calibration)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, calibration: Calibration
) -> DataFrame:
    texts = docs.select(
        passthrough_col,
        docs[calibration.stratum_column].cast("string").alias("stratum"),
        sanitize_text(),
    )
    failure_cols = {
        "base_failed": base_failed(),
        "failed_rule": calibration.failed_rule(col("stratum")),
    }
    evaluated = (
        map_texts(texts, measure, COUNTS_SCHEMA)
        .withColumns(failure_cols)
        .drop("stratum")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("failed_rule").isNull()
    )
