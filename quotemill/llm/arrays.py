"""NumPy helpers for hashing, and for ragged arrays stored as flat values plus row bounds.

Row `i` of a ragged array is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    shifted = np.empty(values.shape, np.uint64)
    mixed += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIXERS, strict=True):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= multiplier
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits. Strings of up to 16 bytes need only their length and first and last eight bytes."""
    content, bounds = flat_bytes(strings)
    lengths = np.diff(bounds)
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=1
    )
    prefixes = uint64_view[bounds[:-1]] & _LOW_BYTES.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * _MIXERS[0])
    rows_over_8 = np.flatnonzero(lengths > 8)
    hashes[rows_over_8] = mix64(
        hashes[rows_over_8] ^ uint64_view[bounds[rows_over_8 + 1] - 8]
    )
    rows_over_16 = np.flatnonzero(lengths > 16)
    long_strings = (
        strings.take(rows_over_16)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes[rows_over_16] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_strings), np.uint64, len(long_strings)
    )
    return hashes


def window_hashes(
    hashes: np.ndarray, offsets: Sequence[int], salt: int = 0
) -> np.ndarray:
    """Combine the `hashes` at the given `offsets` from each position into one hash, zero-padding at the edges."""
    pad_width = max(map(abs, offsets))
    padded = np.pad(hashes, pad_width)
    combined = np.full(len(hashes), salt, np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_GAMMA
        combined += padded[pad_width + offset : pad_width + offset + len(hashes)]
    return mix64(combined)


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def filtered_bounds(bounds: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the row bounds of `values[mask]`."""
    return bounds_from_lengths(row_sums(mask, bounds, np.int64))


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two arrays of non-negative 31-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert the rows to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), signed)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the raw bytes of each row as an Arrow binary array."""
    values = np.ascontiguousarray(values)
    offsets = bounds.astype(np.int64) * (values.nbytes // max(len(values), 1))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row bounds of a string or binary column. The column must not contain nulls."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
