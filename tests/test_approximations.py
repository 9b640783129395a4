"""Test that sketches, peer search and clustering match brute-force results within their stated error bounds."""

import math

import numpy as np
import pytest

from quotemill.market.clusters import BEHAVIOUR_FEATURES, cluster_by_behaviour
from quotemill.market.queries import approx_tracking_peers, coin_behaviour_clusters
from quotemill.marts.staging import build_price_panel
from quotemill.monitoring.distributions import PROFILED_FEATURES
from quotemill.monitoring.queries import approx_feature_bins
from quotemill.quality.coverage import (
    aggregate_coverage_by_period,
    build_daily_summaries,
)
from tests.builders import raw_table, make_price_series
from tests.comparing import assert_tables_equal, run_sql_with_shared_relations


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id DIV 3) AS id",
        "id AS load_id",
        "date_add(DATE '2025-02-01', int(id % 28)) AS report_date",
    )
    month = (
        aggregate_coverage_by_period(build_daily_summaries(df))
        .where("period = 'month'")
        .first()
    )
    assert (month.approx_coins, month.approx_loads) == pytest.approx(
        (200_000, 600_000), rel=0.03
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    features = run_sql_with_shared_relations("FROM features", data_dir)
    actual = approx_feature_bins(spark, data_dir).toPandas()
    assert len(actual) == 99 * len(PROFILED_FEATURES)
    for name, bins in actual.sort_values("percentile").groupby("feature"):
        values = np.sort(features[name].drop_null().to_numpy())
        left, right = (
            np.searchsorted(values, bins["edge"], side) for side in ("left", "right")
        )
        target_rank = len(values) * bins["percentile"] / 100
        tolerance = 0.001 * len(values) + 1
        assert (
            set(bins["n_values"]) == {len(values)}
            and bins["edge"].is_monotonic_increasing
        )
        assert (
            (left < right)
            & (left + 1 - tolerance <= target_rank)
            & (target_rank <= right + tolerance)
        ).all()


def test_tracking_peers_meet_recall_and_similarity_thresholds(spark, data_dir):
    statement = """
        SELECT coin_id, report_date::VARCHAR AS day, daily_return
        FROM day_returns QUALIFY count(*) OVER (PARTITION BY coin_id) >= 30
    """
    vectors = (
        run_sql_with_shared_relations(statement, data_dir)
        .to_pandas()
        .pivot(index="coin_id", columns="day")
        .fillna(0)
    )
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).dropna()
    cosine_similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    n_with_peer = (cosine_similarities.max() >= 0.9).sum()

    actual = approx_tracking_peers(spark, data_dir).collect()
    assert (
        len({row.coin_id for row in actual})
        == len(actual)
        >= n_with_peer - math.ceil(n_with_peer / 10)
        > 0
    )
    for coin, peer, similarity in actual:
        assert (
            similarity == pytest.approx(cosine_similarities.loc[coin, peer])
            and similarity >= 0.9
        )


def test_coins_are_assigned_to_nearest_centroid(spark, data_dir):
    statement = """
        SELECT coin_id, avg(least(abs(daily_return), 1)) AS mean_move,
               avg((daily_return > 0)::INT) AS up_share, avg((daily_return = 0)::INT) AS flat_share
        FROM day_returns GROUP BY coin_id HAVING count(*) >= 20
    """
    actual = coin_behaviour_clusters(spark, data_dir).toArrow()
    assert_tables_equal(
        actual.drop_columns("cluster"),
        run_sql_with_shared_relations(statement, data_dir),
    )
    features = actual.select(BEHAVIOUR_FEATURES).to_pandas().to_numpy()
    labels = actual["cluster"].to_numpy()
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(standardized[:, None] - centroids, axis=2).argmin(axis=1)
        == labels
    ).all()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_one_cluster_per_price_pattern_with_imbalanced_groups(spark, kinds):
    patterns = [
        [1.0] * 24,
        [1.0, 2.0] * 12,
        [1.0, 1.0, 1.1] * 8,
        [float(i) for i in range(1, 25)],
    ]
    coin_prices = [patterns[0]] * 60 + patterns[:kinds]
    rows = [
        row
        for index, prices in enumerate(coin_prices)
        for row in make_price_series(str(index), prices)
    ]
    clustered = (
        cluster_by_behaviour(build_price_panel(raw_table(spark, rows)))
        .drop("coin_id")
        .distinct()
        .collect()
    )
    assert len(clustered) == len({row.cluster for row in clustered}) == kinds
