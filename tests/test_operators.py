"""Compare the generic operators with brute-force results on inputs with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lag, lit, row_number, when

from quotemill.operators import joins
from quotemill.operators import similarity
from quotemill.operators.components import connected_components
from quotemill.operators.keyed import deduplicate_within_batches, latest_per_key, upsert
from quotemill.operators.ordered import (
    with_trailing_window_columns,
    rows_at_ranks,
    with_running_totals,
)
from quotemill.operators.similarity import find_cosine_peers
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.session import temporary_settings
from quotemill.sources.inputs import from_records
from tests.builders import day, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal, get_query_plan


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int]]:
    rng = random.Random(1)
    sizes = {
        "hot": 1500,
        None: 400,
        "": 40,
        **{f"small-{size}": size for size in range(1, 12)},
    }
    return {
        key: [rng.randrange(-5, 50) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def skewed(spark, groups):
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    random.Random(2).shuffle(rows)
    return make_df(spark, "key string, place int, value bigint", rows)


@pytest.fixture(params=["in one block", "cut into blocks"])
def either_way(request):
    if request.param == "cut into blocks":
        request.getfixturevalue("everything_is_hot")


@pytest.mark.usefixtures("either_way")
class TestOrdered:
    def test_trailing_window_frames(self, skewed, groups):
        def build_columns(window):
            return {
                "total": F.sum("value").over(window.rowsBetween(-6, 0)),
                "before": lag("value", 6).over(window),
            }

        expected = [
            (
                key,
                i,
                value,
                sum(values[max(0, i - 6) : i + 1]),
                values[i - 6] if i >= 6 else None,
            )
            for key, values in groups.items()
            for i, value in enumerate(values)
        ]
        assert_rows_equal(
            with_trailing_window_columns(skewed, ["key"], ["place"], 6, build_columns),
            expected,
        )

    def test_running_totals(self, skewed, groups):
        expected = [
            (key, i, values[i], running_total, sum(values))
            for key, values in groups.items()
            for i, running_total in enumerate(accumulate(values))
        ]
        assert_rows_equal(
            with_running_totals(skewed, ["key"], ["place"], {"sum": col("value")}),
            expected,
        )

    def test_row_numbering_without_partition_keys(self, spark):
        numbered_df = with_running_totals(
            spark.range(2000), [], [-col("id")], {"n": lit(1)}
        )
        assert_rows_equal(numbered_df, [(i, 2000 - i, 2000) for i in range(2000)])

    def test_order_statistics(self, skewed, groups):
        selected_df = rows_at_ranks(
            skewed, ["key"], ["value", "place"], lambda n: [lit(1), ceil(n / 2), n]
        )
        expected = [
            (key, rank_index, sorted(values)[index])
            for key, values in groups.items()
            for rank_index, index in enumerate([0, (len(values) - 1) // 2, -1])
        ]
        assert_rows_equal(selected_df.select("key", "pick", "value"), expected)


def test_hot_key_is_split_across_window_partitions(spark):
    df = spark.range(150_000).withColumn(
        "key", when(col("id") < 100_000, 0).otherwise(col("id"))
    )
    numbered_df = with_trailing_window_columns(
        df, ["key"], ["id"], 1, lambda window: {"in_block": row_number().over(window)}
    )
    assert numbered_df.agg(F.max("in_block")).first()[0] < 20_000


@pytest.mark.usefixtures("everything_is_hot")
def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    lookup_df = make_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), (None, 3), ("small-9", 4), ("other", 5)],
    )
    assert_tables_equal(
        joins.salted_join(skewed, lookup_df, "key"), skewed.join(lookup_df, "key")
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2000, True), (1000, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skewed.join(
            joins.broadcast_if_small(
                make_df(spark, "key string", [("hot",), ("x" * 1000,)])
            ),
            "key",
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 1500


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, version int, value int",
        [("a", 2, None), ("a", 1, 7), ("b", -1, 8)],
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], "version", count_as="n"),
        [("a", 2, None, 2), ("b", -1, 8, 1)],
    )


def test_deduplicate_within_batches_drops_duplicates_and_keeps_distinct_rows(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", 1)] * 500 + [("a", None), (None, None)] * 2,
    ).coalesce(1)
    assert_rows_equal(
        deduplicate_within_batches(df), [("a", 1), ("a", None), (None, None)]
    )


def test_upsert_deletes_by_key_then_inserts_entire_batch(spark):
    target_df = make_df(
        spark,
        "key string, old int",
        [("replaced", 1), ("replaced", 2), ("kept", 3), (None, 4)],
    )
    batch_df = make_df(
        spark,
        "key string, new int",
        [("replaced", 5), ("twice", 6), ("twice", 7), (None, 8)],
    )
    retained_rows = [("kept", 3, None), (None, 4, None)]
    inserted_rows = [(key, None, new) for key, new in batch_df.collect()]
    assert_rows_equal(
        upsert(target_df, batch_df, ["key"]), retained_rows + inserted_rows
    )


def test_upsert_with_identity_column_is_idempotent_for_null_keys(spark):
    batch_df = make_df(spark, "key string, row_id int", [("a", 1), (None, 2)])
    assert_tables_equal(
        upsert(batch_df, batch_df, ["key"], identity="row_id"), batch_df
    )


@pytest.mark.parametrize("alpha", [2 / 27, 0.9])
def test_exponential_averages_match_recurrence_on_long_series(spark, alpha):
    rng = random.Random(3)
    series = {
        "long": [10 ** rng.uniform(-9, 6) for _ in range(12_000)],
        "single": [5.0],
    }
    points = [
        (key, i, value)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    df = make_df(spark, "key string, i int, x double", points)
    smoothed_df = with_exponential_averages(df, "key", "i", {"y": ("x", alpha)})
    expected = [
        (key, i, average)
        for key, values in series.items()
        for i, average in enumerate(
            accumulate(values, lambda y, x: alpha * x + (1 - alpha) * y)
        )
    ]
    assert_rows_equal(smoothed_df.drop("x"), expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(900, 1000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_finds_cosine_peers_just_above_threshold_and_among_duplicates(spark):
    rng = np.random.default_rng(5)

    def make_vector_pair(cosine: float) -> list[np.ndarray]:
        base, orthogonal = np.linalg.qr(rng.standard_normal((60, 2)))[0].T
        return [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]

    vectors = [
        vector
        for cosine in [0.905] * 100 + [0.895] * 100
        for vector in make_vector_pair(cosine)
    ]
    vectors = np.array(vectors + [make_vector_pair(1)[0]] * 200)
    records = [
        {"id": i, "vector": list(enumerate(vector * (i + 1), -30))}
        for i, vector in enumerate(vectors)
    ]
    records += [
        {"id": -1, "vector": [(0, 0.0)]},
        {"id": -2, "vector": [(i, 1.0) for i in range(5000)]},
    ]
    matches = find_cosine_peers(
        from_records(spark, records, "id int, vector map<int, double>"), 0.9
    ).collect()

    for vector_id, peer_id, cosine in matches:
        assert vector_id != peer_id
        assert (
            cosine == pytest.approx(vectors[vector_id] @ vectors[peer_id])
            and cosine >= 0.9
        )
    assert len({row.id for row in matches}) == len(matches)
    matches_per_group = Counter(row.id // 200 for row in matches)
    assert (
        matches_per_group[0] >= 194
        and matches_per_group[1] == 0
        and matches_per_group[2] == 200
    )


def test_salted_join_applies_only_to_oversized_buckets_and_finds_same_peers(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    join_input_counts = []
    vectors = rng.standard_normal((300, 60))
    vectors[20:40] = vectors[:20] + 0.2 * rng.standard_normal((20, 60))
    vectors[40:50] = vectors[50] + 0.3 * rng.standard_normal((10, 60))
    records = [
        {"id": i, "vector": list(enumerate(vector))} for i, vector in enumerate(vectors)
    ]
    vectors_df = from_records(spark, records, "id int, vector map<int, double>")

    def salted_join_spy(left_df, right_df, key):
        if key == "bucket":
            join_input_counts.append(right_df.count())
        return joins.salted_join(left_df, right_df, key)

    monkeypatch.setattr(similarity, "salted_join", salted_join_spy)
    baseline_peers = find_cosine_peers(vectors_df, 0.9).toArrow()
    assert join_input_counts == [0] and len(baseline_peers) == 51
    monkeypatch.setattr(similarity, "MAX_PAIRED", 2)
    assert_tables_equal(find_cosine_peers(vectors_df, 0.9), baseline_peers)
    assert join_input_counts[1] > 0


def test_peer_search_stays_subquadratic_with_common_factor(spark, monkeypatch):
    rng = np.random.default_rng(6)
    candidate_counts = Counter()
    comparison_counts = Counter()
    market_factor = rng.standard_normal(120)

    def wrap_with_pair_counter(func, counts: Counter):
        def wrapper(pairs_df, *args):
            counts[len(vectors)] += pairs_df.count()
            return func(pairs_df, *args)

        return wrapper

    monkeypatch.setattr(
        similarity,
        "_plausible",
        wrap_with_pair_counter(similarity._plausible, candidate_counts),
    )
    monkeypatch.setattr(
        similarity,
        "_confirmed",
        wrap_with_pair_counter(similarity._confirmed, comparison_counts),
    )
    for n_vectors in (500, 2000):
        # Pairwise cosine similarity is about 0.7, except for 20 peer pairs among the first 40 vectors.
        vectors = market_factor + 0.65 * rng.standard_normal((n_vectors, 120))
        vectors[20:40] = vectors[:20] + 0.4 * rng.standard_normal((20, 120))
        records = [
            {"id": i, "vector": list(enumerate(vector))}
            for i, vector in enumerate(vectors)
        ]
        assert (
            38
            <= find_cosine_peers(
                from_records(spark, records, "id int, vector map<int, double>"), 0.9
            ).count()
            <= 40
        )
    assert candidate_counts[2000] < 3.2**2 * candidate_counts[500]
    assert comparison_counts[2000] < 2**2 * comparison_counts[500] < 2000
