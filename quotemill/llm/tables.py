"""Read corpus tables and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import shuffle_cleanup
from quotemill.sources.paths import HadoopPath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def materialize_to_parquet(df: DataFrame, path: HadoopPath) -> DataFrame:
    """Write `df` to a new Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning. Upstream shuffle files are released as soon as the write
    completes, so a chain of materialized steps needs disk space for only one step's shuffles.
    """
    spark = df.sparkSession
    with shuffle_cleanup(spark):
        df.write.parquet(str(path), compression="zstd")
    return spark.read.schema(df.schema).parquet(str(path))
