"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other input
tables. All stages except the last preserve the input columns. Null, empty and duplicate rows are handled according
to the rules in `quotemill.llm`, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py /path/to/tables /path/to/output
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from quotemill.llm.credentials import redact_secrets
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.packing import pack_documents
from quotemill.llm.quality import calibrate, drop_low_quality
from quotemill.llm.tables import read_table, read_texts, materialize_to_parquet
from quotemill.session import build_session
from quotemill.sources.paths import HadoopPath
from quotemill.sources.scratch import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, or that fail the base rule or the thresholds calibrated on `labels`."""
    return drop_low_quality(docs, calibrate(docs, read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Documents without secrets are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids. A null or empty text yields one end token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage to read.

    Each table is named after its stage and written to `output_dir`, or by default to a scratch directory that lasts
    for the lifetime of the application. Rerunning with the same `output_dir` skips completed stages. Partial output
    from an interrupted run is neither read nor deleted: the stage is rewritten to `<name>-2`, `<name>-3` and so on.
    """
    base_dir = (
        HadoopPath(spark, output_dir)
        if output_dir
        else create_scratch_dir(spark, "corpus")
    )
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        path = resolve_stage_path(base_dir, name)
        docs = (
            spark.read.parquet(str(path))
            if path.exists()
            else materialize_to_parquet(stage(spark, docs, sf_dir), path)
        )
    return docs


def resolve_stage_path(base_dir: HadoopPath, name: str) -> HadoopPath:
    """Return the path of the completed output of stage `name`, or an unused path for its next attempt."""
    attempt_paths = (
        base_dir / (name if attempt == 1 else f"{name}-{attempt}")
        for attempt in count(1)
    )
    return next(
        path
        for path in attempt_paths
        if (path / "_SUCCESS").exists() or not path.exists()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.tables, arguments.output)
    print(resolve_stage_path(HadoopPath(session, arguments.output), STAGES[-1][0]))
