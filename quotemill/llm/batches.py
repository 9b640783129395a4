"""Running array code over a text column, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` for a function that yields its columns by name, as lists, NumPy arrays or Arrow arrays."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, struct)


def map_texts(
    rows: DataFrame,
    measure: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null column `text` with the columns of `schema`, which `measure` computes for many texts."""
    carried = [field for field in rows.schema if field.name != "text"]
    names = [field.name for field in carried]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes):
            yield {**{name: batch[name] for name in names}, **measure(batch["text"])}

    return map_batches(
        rows, compute, StructType([*carried, *StructType.fromDDL(schema)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Non-empty runs of rows that hold about `slice_bytes` of `column`. No value is ever cut."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)
