"""Plain partitioned Parquet tables that support append, overwrite and upsert for incremental jobs."""

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, unix_date
from pyspark.sql.types import DateType, StructType

from quotemill.functions.planning import pushdown_barrier
from quotemill.operators.joins import with_bloom_filter_match
from quotemill.operators.keyed import upsert
from quotemill.sources.inputs import from_records
from quotemill.sources.paths import HadoopPath
from quotemill.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Few values repeat within a day, so dictionary encoding would add write time with no gain over compression alone.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Consecutive days share a shuffle key so that strings repeated daily for an entity compress well.
DAYS_PER_SHUFFLE_KEY = 4
# An upsert compacts files below this size in the partitions it rewrites, so small files do not accumulate.
SMALL_FILE_BYTES = 128 * 1024

type PartitionValue = date | int | str | None


class ParquetTable:
    """A single-writer Parquet table that any Parquet reader can open.

    The partition column must have bounded cardinality and values that need no escaping in a directory name, such
    as dates or hash buckets. Two hidden directories are stored with the data. `_schema` holds the schema, so that an
    empty table is readable and columns added later read as null in older files. `_pending` stages the result of an
    upsert until its partitions have been overwritten, so that an interruption loses no rows.
    """

    def __init__(
        self,
        path: HadoopPath,
        partition_by: str | None = None,
        columns: str | None = None,
    ):
        """`columns` optionally declares the initial schema as DDL, which applies even before the first write."""
        self.spark = path.spark
        self.path = path
        self.partition_by = partition_by
        self.columns = columns

    def exists(self) -> bool:
        return bool(self._schema_versions())

    def has_partition(self, value: PartitionValue) -> bool:
        return self._folder(_format_partition_value(value)).exists()

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in `df`."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the other partition directories."""
        schema = self._schema()
        if not schema:
            raise FileNotFoundError(f"no table at {self.path}")
        requested_partitions = (
            None
            if partitions is None
            else sorted(set(map(_format_partition_value, partitions)))
        )
        paths = (
            [self.path]
            if requested_partitions is None
            else map(self._folder, requested_partitions)
        )
        if existing_paths := [path for path in paths if path.exists()]:
            df = self._scan(existing_paths, schema)
        else:
            df = from_records(self.spark, [], schema.toDDL())
        for pending_dir in self._interrupted_upserts():
            replaced_partitions = json.loads((pending_dir / "_partitions").read_text())
            staged_df = self.spark.read.schema(schema).parquet(str(pending_dir))
            if requested_partitions is not None:
                staged_df = staged_df.filter(self._lies_in(requested_partitions))
            df = df.filter(~self._lies_in(replaced_partitions)).unionByName(staged_df)
        return df.select(*schema.names)

    def stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream, oldest files first. Intended for append-only tables."""
        reader = self.spark.readStream.schema(self._schema()).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(str(self.path))

    def create_like(self, df: DataFrame) -> None:
        """Ensure that the table exists and has the columns of `df`, without writing its rows."""
        self._admit(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`. Existing data is kept until `df` is fully computed and staged.

        The table is treated as missing while the staged data is copied into place.
        """
        self._claim_folder()
        df = _align_to_schema(
            materialize(df) if self.exists() else df, self._declared_schema()
        )
        self._write(self._gathered(df), "overwrite", partitionOverwriteMode="static")
        self._record_schema(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._overwrite_partitions(self._gathered(self._admit(df)))

    def append(self, df: DataFrame) -> None:
        self._write(self._gathered(self._admit(df)), "append")

    def append_missing(self, df: DataFrame, identity: str) -> None:
        """Append only rows whose `identity` value is not yet in the table, so that reruns are idempotent."""
        self.append(
            df.join(self.read(), identity, "left_anti") if self.exists() else df
        )

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        *,
        identity: str | None = None,
        partitions: Sequence[PartitionValue] | None = None,
    ) -> None:
        """Delete rows whose keys are in `batch_df`, then insert the whole batch; see `operators.keyed.upsert`.

        Only the partitions affected by the batch are read and written. Passing `partitions` filters the
        batch to those partitions and skips the scan needed to discover them.
        """
        if self.partition_by not in keys:
            raise ValueError(
                f"the keys of an upsert must include the partition column of {self.path}"
            )
        if partitions is None:
            batch_df = materialize(batch_df)
            partitions = self.partitions_of(batch_df)
        affected_partitions = sorted(map(_format_partition_value, partitions))
        batch_df = self._admit(batch_df.filter(self._lies_in(affected_partitions)))
        if existing_partitions := [
            value for value in partitions if self.has_partition(value)
        ]:
            self._rewrite(
                affected_partitions,
                self._merged(existing_partitions, batch_df, keys, identity),
            )
        elif affected_partitions:
            self._overwrite_partitions(self._gathered(batch_df))

    def _merged(
        self,
        partitions: Sequence[PartitionValue],
        batch_df: DataFrame,
        keys: Sequence[str],
        identity: str | None,
    ) -> DataFrame:
        """Return the upsert result, ready to write. Most unchanged rows are not shuffled."""
        names = sorted(set(map(_format_partition_value, partitions)))
        target_df = self._scan(map(self._folder, names), self._schema())
        in_partitions = self._lies_in(names)
        with_file_size_df = target_df.withColumn(
            "_file_size", col("_metadata.file_size")
        )
        flagged_df = with_bloom_filter_match(
            with_file_size_df, batch_df.filter(in_partitions), keys
        )
        # The Bloom filter on the keys cannot rule out a match on the identity column.
        needs_shuffle = (
            lit(True)
            if identity
            else col("may_match") | (col("_file_size") < SMALL_FILE_BYTES)
        )
        merged_df = upsert(
            flagged_df.filter(needs_shuffle).select(target_df.columns),
            batch_df.filter(in_partitions),
            keys,
            identity,
        )
        rebalanced_df = self._gathered(
            merged_df.unionByName(batch_df.filter(~in_partitions))
        )
        return (
            flagged_df.filter(~needs_shuffle)
            .select(target_df.columns)
            .unionByName(rebalanced_df)
        )

    def _scan(self, paths: Iterable[HadoopPath], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.path))
            .parquet(*map(str, paths))
        )

    def _claim_folder(self) -> None:
        """Create an ownership marker for the directory, so that a mistyped path never overwrites unrelated files."""
        marker = self.path.with_name(f"_{self.path.name}.table")
        if not marker.exists():
            if self.path.names():
                raise FileExistsError(
                    f"{self.path} holds files, but not a table of this warehouse"
                )
            marker.create()

    def _admit(self, df: DataFrame) -> DataFrame:
        """Prepare to write `df`: recover any interrupted upsert and add new columns to the schema."""
        self._claim_folder()
        for pending_dir in self._interrupted_upserts():
            logger.warning("Finishing the interrupted upsert %s", pending_dir)
            self._apply(pending_dir)
        df = _align_to_schema(df, self._schema())
        self._record_schema(df.schema)
        return df

    def _rewrite(self, partition_names: Sequence[str], df: DataFrame) -> None:
        """Overwrite partitions with an already rebalanced `df` derived from them, staging it in `_pending` first."""
        pending_dir = (self.path / "_pending").new_folder("upsert")
        df.write.mode("append").options(**PARQUET_OPTIONS).parquet(str(pending_dir))
        # Commit point: readers now see the upsert, and the next write completes it if it is interrupted.
        (pending_dir / "_partitions").create(json.dumps(partition_names))
        self._apply(pending_dir)
        pending_dir.remove()

    def _apply(self, pending_dir: HadoopPath) -> None:
        self._overwrite_partitions(
            self.spark.read.schema(self._schema()).parquet(str(pending_dir))
        )
        (pending_dir / "_applied").create()

    def _interrupted_upserts(self) -> list[HadoopPath]:
        root = self.path / "_pending"
        committed_dirs = [
            root / name
            for name in root.names()
            if (root / name / "_partitions").exists()
        ]
        return [path for path in committed_dirs if not (path / "_applied").exists()]

    def _overwrite_partitions(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that a small partition is written as one file and a large one is split across tasks."""
        if not self.partition_by:
            return df.hint("rebalance")
        shuffle_key = col(self.partition_by)
        if df.schema[self.partition_by].dataType == DateType():
            shuffle_key = floor(unix_date(shuffle_key) / DAYS_PER_SHUFFLE_KEY)
        # The barrier is a generator, so Spark also preserves any upstream sort added to improve shuffle compression.
        return (
            df.withColumn("_key", pushdown_barrier(shuffle_key))
            .hint("rebalance", "_key")
            .drop("_key")
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.write.partitionBy([self.partition_by] if self.partition_by else [])
        writer.mode(mode).options(**PARQUET_OPTIONS, **options).parquet(str(self.path))

    def _declared_schema(self) -> StructType:
        return StructType.fromDDL(self.columns) if self.columns else StructType()

    def _schema_versions(self) -> list[str]:
        return [
            name for name in (self.path / "_schema").names() if name.endswith(".json")
        ]

    def _schema(self) -> StructType:
        if versions := self._schema_versions():
            return StructType.fromJson(
                json.loads((self.path / "_schema" / versions[-1]).read_text())
            )
        return self._declared_schema()

    def _record_schema(self, schema: StructType) -> None:
        # Schema evolution only adds columns, so the column count serves as the version number.
        (self.path / "_schema" / f"{len(schema):05d}.json").create(
            schema.toNullable().json()
        )

    def _lies_in(self, partition_names: Sequence[str]) -> Column:
        return coalesce(
            col(self.partition_by).cast("string"), lit(NULL_PARTITION)
        ).isin(*partition_names)

    def _folder(self, name: str) -> HadoopPath:
        return self.path / f"{self.partition_by}={name}"


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` with the columns of `schema` first, null-filled if missing, followed by any new columns."""
    new_fields = [field for field in df.schema if field.name not in schema.names]
    return df.to(StructType([*schema, *new_fields]).toNullable())


def _format_partition_value(value: PartitionValue) -> str:
    return NULL_PARTITION if value is None else str(value)
