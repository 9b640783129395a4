"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words selected by a mask, so it tolerates substitutions at the positions the mask ignores.
A seed shared by a document and a benchmark item yields a candidate alignment, which is then verified word by word.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.functions.planning import pushdown_barrier
from quotemill.llm.arrays import to_list_array, bounds_from_lengths, window_hashes
from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.bloom import BloomFilter
from quotemill.llm.documents import (
    document_keys,
    exclude_by_keys,
    keyed_texts,
    sanitize_text,
)
from quotemill.llm.tables import materialize_to_parquet
from quotemill.llm.words import TokenizedTexts
from quotemill.operators.joins import lookup
from quotemill.sources.scratch import materialize, scratch_space

MAX_FILTER_BYTES = 128 << 20

_SEEDED_SCHEMA = "words array<long>, seed array<long>, position array<int>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `min_matches` matches within `window` aligned words, ignoring case and outer punctuation.

    Items shorter than the window require the same match ratio, rounded up. Items with fewer than `exact_below` words
    must match exactly. The masks must be lossless: for any placement of substitutions in a window, at least one mask
    avoids them all. The result therefore equals a brute-force comparison of every document and item at every offset.
    """

    window: int = 16
    min_matches: int = 12
    exact_below: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "11100010011",
        "110001001011",
        "1100100100011",
        "10100000100111",
    )
    # Lower-weight seeds yield more candidates, so they are used only for items that need fewer than `min_matches`.
    short_masks: tuple[str, ...] = ("1111", "11011", "1100011")

    def __post_init__(self):
        if not 1 <= self.exact_below <= self.window:
            raise ValueError(
                f"exact_below must lie between 1 and the window of {self.window}"
            )
        for length in range(self.exact_below, self.window + 1):
            placements = [
                int(mask, 2) << shift
                for mask in self.masks_for(length)
                for shift in range(length)
            ]
            for match_positions in combinations(range(length), self.needed(length)):
                matches = sum(1 << position for position in match_positions)
                if all(placement & ~matches for placement in placements):
                    raise ValueError(f"no mask finds the matches {matches:b}")

    def needed(self, length: int) -> int:
        """Return the number of matching words required for an overlap with an item of `length` words."""
        if length < self.exact_below:
            return length
        return math.ceil(min(length, self.window) * self.min_matches / self.window)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks that detect every overlap with an item of `length` words."""
        if length < self.exact_below:
            return ("1" * length,) if length else ()
        return (
            self.short_masks if self.needed(length) < self.min_matches else self.masks
        )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `overlaps` with `benchmark` (item_id, text) for each row of `docs`.

    Each overlap has `start` and `end` (word offsets, end exclusive), `n_matches` in that range, and `item_id`, the
    smallest id among items with the same text. Null and empty texts never match, on either side. Texts are never
    truncated, duplicate rows get the same result, and other columns are ignored. An empty benchmark flags no
    documents, and an empty `docs` produces no rows.
    """
    overlap = struct("start", "end", "n_matches", "item_id")
    overlaps = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    return lookup(document_keys(docs), overlaps, ["key"], "left").select(
        "key.doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of `docs` that do not overlap any `benchmark` item."""
    return exclude_by_keys(
        docs, _find_overlaps(docs, benchmark, rule).select("key").distinct()
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per document `key` and verified alignment.

    The corpus is scanned once. A Bloom filter of the benchmark seeds drops nearly all document seeds map-side,
    so only candidate documents are materialized and joined.
    """
    with scratch_space(docs.sparkSession, "decontamination") as scratch_dir:
        texts = benchmark.groupBy(sanitize_text()).agg(
            F.min("item_id").alias("item_id")
        )
        indexed_texts = texts.withColumn("item", monotonically_increasing_id())
        seeded_items = map_texts(
            indexed_texts, partial(_extract_item_seeds, rule), _SEEDED_SCHEMA
        )
        items = materialize_to_parquet(
            seeded_items.filter(size("words") > 0), scratch_dir / "items"
        )
        item_seeds = items.select(
            "item", size("words").alias("item_length"), _explode_seeds("item_position")
        )

        lengths = (
            items.select(least(size("words"), lit(rule.window))).distinct().collect()
        )
        masks = sorted(
            {mask for (length,) in lengths for mask in rule.masks_for(length)}
        )
        bloom_filter = BloomFilter(item_seeds, "seed", MAX_FILTER_BYTES)
        seeded_docs = map_texts(
            keyed_texts(docs),
            partial(_extract_document_seeds, masks, bloom_filter),
            _SEEDED_SCHEMA,
        )
        candidates = materialize_to_parquet(
            seeded_docs.filter(size("seed") > 0), scratch_dir / "suspects"
        )

        hits = candidates.select("key", _explode_seeds("position")).join(
            item_seeds, "seed"
        )
        shift = (col("position") - col("item_position")).alias("shift")
        alignments = hits.select("key", "item", "item_length", shift).distinct()
        return materialize(
            _verify_alignments(alignments, candidates, items, rule).distinct()
        )


def _extract_item_seeds(rule: OverlapRule, texts: pa.Array) -> Columns:
    """Extract the seeds of each benchmark item using the masks for its length."""
    words = TokenizedTexts.normalised(texts)
    lengths = np.minimum(words.counts, rule.window)
    lengths_by_mask = defaultdict(list)
    for length in np.unique(lengths).tolist():
        for mask in rule.masks_for(length):
            lengths_by_mask[mask].append(length)

    def select_by_length(mask: str, _: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.isin(lengths, lengths_by_mask[mask])[words.owners])

    return _extract_seeds(words, list(lengths_by_mask), select_by_length)


def _extract_document_seeds(
    masks: list[str], screen: BloomFilter, texts: pa.Array
) -> Columns:
    """Extract the seeds of each document that pass the Bloom filter `screen`."""
    return _extract_seeds(
        TokenizedTexts.normalised(texts),
        masks,
        lambda _, hashes: screen.passing(hashes),
    )


def _extract_seeds(
    words: TokenizedTexts,
    masks: list[str],
    selector: Callable[[str, np.ndarray], np.ndarray],
) -> Columns:
    """Return each text's seeds chosen by `selector`, their positions, and its word hashes if it has any seeds."""
    starts = [np.empty(0, np.int64)]
    seeds = [np.empty(0, np.uint64)]
    for mask in masks:
        hashes = window_hashes(
            words.hashes,
            [offset for offset, bit in enumerate(mask) if bit == "1"],
            int(mask, 2),
        )
        selected = selector(mask, hashes)
        starts.append(selected[words.remaining[selected] >= len(mask)])
        seeds.append(hashes[starts[-1]])

    order = np.argsort(np.concatenate(starts))
    starts = np.concatenate(starts)[order]
    seeds = np.concatenate(seeds)[order]
    bounds = np.searchsorted(starts, words.bounds)
    has_seeds = np.diff(bounds) > 0
    return {
        "words": to_list_array(
            words.hashes[np.repeat(has_seeds, words.counts)],
            bounds_from_lengths(words.counts * has_seeds),
        ),
        "seed": to_list_array(seeds, bounds),
        "position": to_list_array(words.positions[starts].astype(np.int32), bounds),
    }


def _explode_seeds(position_name: str) -> Column:
    return inline(arrays_zip("seed", "position")).alias("seed", position_name)


def _verify_alignments(
    alignments: DataFrame, candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare the aligned words and return the span from the first to the last window with enough matches."""
    doc_start = greatest("shift", lit(0))
    item_start = greatest(-col("shift"), lit(0))
    excerpts = alignments.join(candidates, "key").select(
        *alignments.columns,
        F.slice("words", doc_start + 1, col("item_length") - item_start).alias(
            "excerpt"
        ),
    )
    match_flags = zip_with(
        "excerpt", F.slice("words", item_start + 1, "item_length"), lambda x, y: x == y
    )
    required_matches = lit([rule.needed(length) for length in range(rule.window + 1)])
    compared = excerpts.join(items, "item").select(
        "key",
        "item_id",
        get(required_matches, least("item_length", lit(rule.window))).alias("needed"),
        pushdown_barrier(
            array_compact(
                transform(
                    match_flags, lambda is_match, i: when(is_match, doc_start + i)
                )
            )
        ).alias("matches"),
    )

    def index_if_window_start(position: Column, index: Column) -> Column:
        return when(
            get("matches", index + col("needed") - 1) - position < rule.window, index
        )

    windows = compared.select(
        "*",
        pushdown_barrier(transform("matches", index_if_window_start)).alias("openers"),
    )
    first = array_min("openers")
    last = array_max("openers") + col("needed") - 1
    return windows.filter(first.isNotNull()).select(
        "key",
        "item_id",
        get("matches", first).alias("start"),
        (get("matches", last) + 1).alias("end"),
        (last - first + 1).alias("n_matches"),
    )
