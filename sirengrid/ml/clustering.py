"""K-means clustering on standardized features."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column
from pyspark.sql.functions import expr

from sirengrid.ml.features import WEIGHT_COL, WeightedPoints, Scaling

CLUSTER_COL = "cluster_prediction"
N_CLUSTERS = 6
SEED = 123

# K-means has converged when no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100
MAX_STARTS = 10


def fit_clusters(points: WeightedPoints, k: int = N_CLUSTERS) -> PipelineModel:
    """Fit a pipeline that scales features and adds `cluster_prediction`, with k-means last.

    K-means can leave a cluster empty on small or skewed datasets. In that case, the fit is retried
    with random initialization.
    """
    scaling = points.scaling
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(scaling.expressions())} FROM __THIS__"
        ),
        VectorAssembler(inputCols=scaling.columns, outputCol="scaled_features"),
    ]
    scaled = PipelineModel(stages).transform(points.table)
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            featuresCol="scaled_features",
            predictionCol=CLUSTER_COL,
            weightCol=WEIGHT_COL,
            k=k,
            seed=SEED + attempt,
            initMode="random" if attempt else "k-means||",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            # The block solver fails when there are fewer points than clusters.
            solver="block" if points.n_points >= k else "row",
        ).fit(scaled)
        if sum(size > 0 for size in kmeans.summary.clusterSizes) == min(
            k, points.n_points
        ):
            break
    return PipelineModel([*stages, kmeans])


def get_cluster_centres(model: PipelineModel) -> list[list[float]]:
    """Return the cluster centres of a `fit_clusters` model, in scaled units."""
    return [centre.tolist() for centre in model.stages[-1].clusterCenters()]


def squared_distance(scaling: Scaling, centre_column: str) -> Column:
    """Return the squared distance from a row's scaled features to the array in `centre_column`."""
    terms = (
        f"pow({name} - {centre_column}[{i}], 2)"
        for i, name in enumerate(scaling.columns)
    )
    return expr(" + ".join(terms))
