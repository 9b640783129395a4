"""Table storage for incremental jobs, designed to keep I/O close to the size of each batch."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from quotemill.operators.history import day_masks, days_around, merge_day_masks
from quotemill.operators.joins import with_bloom_filter_match
from quotemill.sources.paths import HadoopPath
from quotemill.sources.scratch import materialize
from quotemill.sources.table import PartitionValue, ParquetTable

# A merge-on-read partition is compacted once it exceeds this many appends.
MAX_APPENDS = 16


class MergeOnReadTable(ParquetTable):
    """A table that appends changes and applies `merge` at read time. Partition values must be non-null.

    `merge` must be idempotent so that batches can be replayed and partitions compacted at any time.
    """

    def __init__(
        self,
        path: HadoopPath,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(path, partition_by)
        self._merge = merge

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        unmerged_df = super().read(partitions)
        return self._merge(unmerged_df).select(unmerged_df.columns)

    def add(self, rows: DataFrame) -> list[PartitionValue]:
        """Append `rows` and return the affected partitions, compacting them as needed. Evaluates `rows` twice."""
        self.append(rows)
        affected_partitions = self.partitions_of(rows)
        if to_compact := [
            name
            for name in map(str, affected_partitions)
            if self._n_appends(name) > MAX_APPENDS
        ]:
            self._rewrite(to_compact, self._gathered(self.read(to_compact)))
        return affected_partitions

    def _n_appends(self, partition_name: str) -> int:
        """Count the distinct writes to a partition using Spark's part-<task>-<write ID> file names."""
        return len(
            {
                name.split("-")[2]
                for name in self._folder(partition_name).names()
                if name.startswith("part-")
            }
        )


class DayIndex:
    """An index of the dates present for each entity in a daily table, stored in a hidden subdirectory of the table.

    Row-based windows can span any number of days. The index lets a batch prune partitions: a new entity needs none,
    and a late-arriving row needs only those around it. It stores one bitmask per entity and month. It is built
    lazily and dropped when the table is replaced.
    """

    def __init__(self, table: ParquetTable, key: str):
        self._table = table
        self._keys = [key, "report_date"]
        self._masks = MergeOnReadTable(
            table.path / "_index/days", "month", merge_day_masks
        )

    def record(self, rows: DataFrame) -> None:
        """Index `rows` before they are written to the table. An interrupted batch must be replayed."""
        if self._masks.exists():
            self._masks.add(day_masks(rows.select(self._keys)))

    def rows_around(self, batch_df: DataFrame, before: int, after: int) -> DataFrame:
        """Read each entity's stored rows in its batch date range, plus `before` preceding and `after` following rows."""
        if not self._masks.exists():
            self._masks.replace(day_masks(self._table.read().select(self._keys)))
        keys_df = materialize(
            days_around(self._masks.read(), batch_df.select(self._keys), before, after)
        )
        stored_df = with_bloom_filter_match(
            self._table.read(self._table.partitions_of(keys_df)), keys_df, self._keys
        )
        return (
            stored_df.filter("may_match")
            .drop("may_match")
            .join(keys_df, self._keys, "left_semi")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Update the index, then upsert `rows` into the table. `rows` must be materialized."""
        self.record(rows)
        self._table.upsert(rows, self._keys, partitions=self._table.partitions_of(rows))
