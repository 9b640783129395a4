"""Clustering coins by price behaviour, to separate pegged and inactive coins from low- and high-volatility ones."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, least, lit, stddev_pop, when

from quotemill.functions.numbers import has_multiple_values
from quotemill.market.relations import MIN_DAYS
from quotemill.marts.staging import compute_daily_returns
from quotemill.sources.scratch import materialize

BEHAVIOUR_FEATURES = ("mean_move", "up_share", "flat_share")
MAX_ITERATIONS = 300


def compute_behaviour_features(panel: DataFrame) -> DataFrame:
    """Compute each coin's mean absolute daily return (capped at 1 per day) and its fractions of up and flat days."""
    daily_return = col("daily_return")
    return (
        compute_daily_returns(panel)
        .groupBy("coin_id")
        .agg(
            count("*").alias("n_days"),
            avg(least(F.abs(daily_return), lit(1.0))).alias("mean_move"),
            avg((daily_return > 0).cast("double")).alias("up_share"),
            avg((daily_return == 0).cast("double")).alias("flat_share"),
        )
        .filter(col("n_days") >= MIN_DAYS)
        .drop("n_days")
    )


def cluster_by_behaviour(
    panel: DataFrame, n_clusters: int = 4, n_starts: int = 4
) -> DataFrame:
    """Return the features with a `cluster` from k-means on their z-scores, using the best of `n_starts` runs."""
    features = materialize(compute_behaviour_features(panel))
    z_scores = _standardize_features(features)
    if not z_scores:
        return features.withColumn("cluster", lit(0))
    feature_vectors = features.withColumn("features", array_to_vector(array(*z_scores)))

    @inheritable_thread_target(panel.sparkSession)
    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            initSteps=3,
            predictionCol="cluster",
        )
        return k_means.fit(feature_vectors)

    with ThreadPoolExecutor(n_starts) as pool:
        best_model = min(
            pool.map(fit, range(n_starts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(feature_vectors).drop("features")


def _standardize_features(features: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance, dropping features that are constant across coins."""
    means = array(*map(avg, BEHAVIOUR_FEATURES))
    stddevs = array(
        *(
            when(has_multiple_values(feature), stddev_pop(feature))
            for feature in BEHAVIOUR_FEATURES
        )
    )
    stats = zip(BEHAVIOUR_FEATURES, *features.agg(means, stddevs).first(), strict=True)
    return [(col(feature) - mean) / stddev for feature, mean, stddev in stats if stddev]
