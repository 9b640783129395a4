"""Counts keyed by 64-bit hash, aggregated with Spark and stored as shards of sorted arrays that workers memory-map.

The leading bits of a hash select its shard, and the next 48 are its key within the shard. The shard count scales
with the corpus, keeping the false positive rate at about one in a hundred million lookups. An entry takes seven or
eight bytes: its key, and an index into the shard's dictionary of distinct count rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from quotemill.llm.arrays import run_starts, mix64
from quotemill.llm.batches import Columns
from quotemill.llm.files import local_folder, published_file

BLOCK_SCHEMA = "shard int, gaps binary, codes binary, rows binary"

_KEY_BITS = 48
_MERGE_BYTES = 24 << 20


class _Shard(NamedTuple):
    high: np.ndarray
    low: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


@dataclass
class HashTable:
    """A sharded table stored in the folder `uri`, with `width` counts per hash. `empty_shards` have no file."""

    uri: str
    shard_bits: int
    width: int
    empty_shards: tuple[int, ...] = ()

    def blocks(self, hashes: np.ndarray, counts: np.ndarray) -> Columns:
        """Sum the rows of `counts` by hash and serialize the result as one block per shard for the shuffle.

        Spark's fast codec compresses this data poorly, so each block delta-encodes its sorted keys and
        dictionary-encodes its rows of sums, which have low cardinality.
        """
        addresses, sums = _sum_by_key(self._addresses(hashes), counts)
        keys, (shard_ids, bounds) = self._keys(addresses), self._by_shard(addresses)
        encoded = [
            _dictionary_encode_rows(sums[start:end]) for start, end in pairwise(bounds)
        ]
        return {
            "shard": shard_ids,
            "gaps": [
                _pack(np.diff(keys[start:end], prepend=np.uint64(0)))
                for start, end in pairwise(bounds)
            ],
            "codes": [_pack(codes) for codes, _ in encoded],
            "rows": [zstandard.compress(rows, 1) for _, rows in encoded],
        }

    def write_shard(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Merge the blocks of one shard and publish its file. Yield the shard id and counts unless it is empty."""
        keys = []
        counts = []
        pending_bytes = 0
        shard_id = None
        for block in (block for batch in blocks for block in batch.to_pylist()):
            shard_id = block["shard"]
            rows = np.frombuffer(zstandard.decompress(block["rows"])).reshape(
                -1, self.width
            )
            keys.append(np.cumsum(_unpack(block["gaps"], np.uint64)))
            counts.append(rows.take(_unpack(block["codes"], np.int32), axis=0))
            pending_bytes += counts[-1].nbytes
            if pending_bytes > max(_MERGE_BYTES, counts[0].nbytes):
                merged = _sum_by_key(np.concatenate(keys), np.concatenate(counts))
                keys = [merged[0]]
                counts = [merged[1]]
                pending_bytes = 0
        if shard_id is not None:
            keys, counts = _sum_by_key(np.concatenate(keys), np.concatenate(counts))
            counts = np.rint(counts, out=counts).astype(np.int64)
            self._publish(shard_id, keys, counts)
            yield shard_id, counts

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if it is missing. Shards are probed in key order."""
        addresses, inverse = np.unique(self._addresses(hashes), return_inverse=True)
        keys, (shard_ids, bounds) = self._keys(addresses), self._by_shard(addresses)
        counts = np.zeros((len(keys), self.width))
        for shard_id, (start, end) in zip(
            shard_ids.tolist(), pairwise(bounds), strict=True
        ):
            if shard_id not in self.empty_shards:
                shard = self._mapped(shard_id)
                positions, is_missing = _lookup_keys(shard, keys[start:end])
                counts[start:end] = shard.rows.take(shard.codes.take(positions), axis=0)
                counts[start + np.flatnonzero(is_missing)] = 0
        return counts.take(inverse, axis=0)

    @property
    def _key_bits(self) -> int:
        return min(_KEY_BITS, 64 - self.shard_bits)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.shard_bits - self._key_bits)

    def _keys(self, addresses: np.ndarray) -> np.ndarray:
        return addresses & ((1 << self._key_bits) - 1)

    def _by_shard(self, sorted_addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = (sorted_addresses >> self._key_bits).astype(np.int32)
        starts = np.flatnonzero(run_starts(shard_ids))
        return shard_ids[starts], np.append(starts, len(shard_ids))

    def _publish(self, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> None:
        codes, rows = _dictionary_encode_rows(counts)
        encoded = pa.DictionaryArray.from_arrays(
            codes.astype(np.min_scalar_type(len(rows))),
            pa.FixedSizeListArray.from_arrays(rows.ravel(), self.width),
        )
        table = pa.table(
            {
                "high": (keys >> 16).astype(np.uint32),
                "low": keys.astype(np.uint16),
                "counts": encoded,
            }
        )
        with published_file(self.uri, _file_name(shard_id)) as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write(table)

    @cached_property
    def _mapped(self) -> Callable[[int], _Shard]:
        @lru_cache(maxsize=8192)
        def open_shard(shard_id: int) -> _Shard:
            with pa.memory_map(
                f"{local_folder(self.uri)}/{_file_name(shard_id)}"
            ) as file:
                high, low, counts = pa.ipc.open_file(file).get_batch(0).columns
            rows = counts.dictionary.values.to_numpy().reshape(-1, self.width)
            return _Shard(
                high.to_numpy(), low.to_numpy(), counts.indices.to_numpy(), rows
            )

        return open_shard


def _file_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.arrow"


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    sums = np.empty((len(unique_keys), counts.shape[1]))
    for index, column in enumerate(counts.T):
        sums[:, index] = np.bincount(group_ids, column)
    return unique_keys, sums


def _dictionary_encode_rows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dictionary index and the dictionary of distinct rows."""
    bits = counts.view(np.uint64)
    # Integer-valued doubles differ only in their high bits. Mix those down, or multiplication would discard too many.
    row_hashes = pa.array(
        (bits ^ bits >> 52 ^ bits >> 29) @ (mix64(np.arange(bits.shape[1])) | 1)
    )
    codes = row_hashes.dictionary_encode().indices.to_numpy()
    row_indices = np.empty(codes.max() + 1, np.intp)
    row_indices[codes] = np.arange(len(codes))
    rows = counts.take(row_indices, axis=0)
    if not np.array_equal(rows.take(codes, axis=0), counts):
        rows, codes = np.unique(counts, axis=0, return_inverse=True)
    return codes.astype(np.int32), rows


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress `values`. Grouping bytes by significance lets unused high bytes compress away."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.copy(), 1
    )


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.column_stack(byte_planes).view(dtype).ravel()


def _lookup_keys(shard: _Shard, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return key positions and a mask of missing keys, by binary search on the high bits and a linear scan of ties."""
    high = (keys >> 16).astype(np.uint32)
    low = keys.astype(np.uint16)
    last_index = len(shard.high) - 1
    positions = np.searchsorted(shard.high, high).clip(max=last_index)
    while True:
        same_high = shard.high.take(positions) == high
        stored_low = shard.low.take(positions)
        should_advance = same_high & (stored_low < low) & (positions < last_index)
        if not should_advance.any():
            return positions, ~same_high | (stored_low != low)
        positions += should_advance
