"""Shared scratch storage that is accessible to all executors and survives executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.paths import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory, also setting it as the checkpoint directory if none is set.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quotemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, purpose: str) -> HadoopPath:
    """Create an empty directory under the shared root that is deleted on application exit."""
    scratch_dir = HadoopPath(spark, ensure_shared_root(spark)).new_folder(purpose)
    scratch_dir.remove_at_exit()
    return scratch_dir


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[HadoopPath]:
    """Yield a new, empty directory under the shared root and delete it when the context exits."""
    scratch_dir = HadoopPath(spark, ensure_shared_root(spark)).new_folder(purpose)
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so it can be reused without recomputation."""
    ensure_shared_root(df.sparkSession)
    return df.checkpoint()
