"""Feature standardization and k-means clustering of calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col

from sirengrid.functions.statistics import weighted_mean
from sirengrid.ml.clustering import (
    CLUSTER_COL,
    N_CLUSTERS,
    get_cluster_centres,
    fit_clusters,
    squared_distance,
)
from sirengrid.ml.features import (
    FEATURES,
    LABEL_COL,
    WEIGHT_COL,
    build_weighted_points,
    fit_scaling,
)
from sirengrid.plans.inputs import load_model_rows
from sirengrid.runtime import map_concurrently, create_small_dataframe
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import spool

CLUSTERED_SCHEMA = (
    f"row_id bigint, {CLUSTER_COL} int, cluster_size bigint, squared_distance double"
)
SWEEP_SCHEMA = (
    "k int, cluster_id int, n_rows bigint, centre array<double>, cluster_size bigint, "
    "cost double, avg_response_time double"
)


def _materialize_features(
    spark: SparkSession, data_dir: str, frame_dir: str | None
) -> DataFrame:
    """Materialize the call features for reuse by the fit and transform passes."""
    model_rows = load_model_rows(spark, data_dir, frame_dir)
    return spool(model_rows.select("row_id", *FEATURES, MINUTES_COL), "features")


def standardized_features(
    spark: SparkSession, data_dir: str, frame_dir: str | None = None
) -> DataFrame:
    """Scale the six features to zero mean and unit variance so that none dominates distances."""
    features = _materialize_features(spark, data_dir, frame_dir)
    return features.selectExpr("row_id", *fit_scaling(features).expressions())


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    frame_dir: str | None = None,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster calls by event class, location, season, weather and crash count.

    `squared_distance` is measured to the mean of the call's cluster and serves as an outlier score.
    """
    features = _materialize_features(spark, data_dir, frame_dir)
    points = build_weighted_points(features)
    if points is None:
        return create_small_dataframe(spark, [], CLUSTERED_SCHEMA)
    model = fit_clusters(points, k)
    mean = array(
        *(weighted_mean(col(name), col(WEIGHT_COL)) for name in points.scaling.columns)
    )
    by_cluster = model.transform(points.table).groupBy(CLUSTER_COL)
    cluster_stats = by_cluster.agg(
        F.sum(WEIGHT_COL).alias("cluster_size"), mean.alias("mean")
    )
    distance = squared_distance(points.scaling, "mean").alias("squared_distance")
    # Safe to broadcast: one row per cluster.
    clustered = model.transform(features).join(broadcast(cluster_stats), CLUSTER_COL)
    return clustered.select("row_id", CLUSTER_COL, "cluster_size", distance)


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    frame_dir: str | None = None,
    ks: Sequence[int] = range(2, 11),
) -> DataFrame:
    """Return cluster statistics and costs for each k, for choosing k with the elbow method."""
    points = build_weighted_points(load_model_rows(spark, data_dir, frame_dir))
    weight = col(WEIGHT_COL)

    def fit_and_summarize(k: int) -> list[tuple]:
        model = fit_clusters(points, k)
        centres = get_cluster_centres(model)
        centres_df = create_small_dataframe(
            spark, enumerate(centres), f"{CLUSTER_COL} int, centre array<double>"
        )
        clustered = model.transform(points.table).join(
            broadcast(centres_df), CLUSTER_COL
        )
        cluster_stats = clustered.groupBy(CLUSTER_COL).agg(
            F.sum(weight),
            F.sum(weight * squared_distance(points.scaling, "centre")),
            weighted_mean(col(LABEL_COL), weight),
        )
        return [
            (k, cluster, points.n_calls, centres[cluster], *stats)
            for cluster, *stats in cluster_stats.collect()
        ]

    valid_ks = [k for k in ks if points is not None and k <= points.n_points]
    summaries = map_concurrently(
        spark, fit_and_summarize, valid_ks, parallelism=max(len(valid_ks), 1)
    )
    return create_small_dataframe(
        spark, [row for rows in summaries for row in rows], SWEEP_SCHEMA
    )
