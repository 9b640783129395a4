"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy on the executors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

PROBES = 6
BYTES_PER_HASH = 16
_LOW_HALF = 0xFFFFFFFF


class BloomFilter:
    """A broadcast Bloom filter capped at `max_bytes`. Beyond the cap, more hashes only raise the false positive rate."""

    def __init__(self, rows: DataFrame, column: str, max_bytes: int):
        target_cells = max(min(rows.count() * BYTES_PER_HASH, max_bytes) // 8, 1)
        cells = np.zeros(1 << (target_cells.bit_length() - 1), np.uint64)
        self._last_bit = 64 * len(cells) - 1

        start = col(column).bitwiseAND(_LOW_HALF)
        stride = shiftrightunsigned(column, 32)
        bit_positions = [
            (start + probe * stride).bitwiseAND(self._last_bit)
            for probe in range(PROBES)
        ]
        bits = rows.select(explode(array(*bit_positions)).alias("bit"))
        by_cell = bits.groupBy(shiftright("bit", 6).alias("cell"))
        cell_masks = by_cell.agg(
            expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
        ).toArrow()
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        self._cells = rows.sparkSession.sparkContext.broadcast(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that may be in the filter. There are no false negatives."""
        cells = self._cells.value
        indices = np.arange(len(hashes))
        for probe in range(PROBES):
            bits = ((hashes & _LOW_HALF) + probe * (hashes >> 32)) & self._last_bit
            hits = np.flatnonzero(
                (cells[(bits >> 6).view(np.int64)] >> (bits & 63)) & 1
            )
            hashes, indices = hashes[hits], indices[hits]
        return indices
