"""Response time model: scaling, clustering and gradient-boosted trees in one MLlib pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from sirengrid.functions.parsing import quoted
from sirengrid.ml.clustering import CLUSTER_COL, SEED, fit_clusters
from sirengrid.ml.features import (
    FEATURES,
    LABEL_COL,
    WEIGHT_COL,
    WeightedPoints,
    build_weighted_points,
    split_heavy_points,
)

N_TREES = 20
STEP_SIZE = 0.1

# Each training task is serialized with all trees built since the last checkpoint, so deeper trees
# need more frequent checkpoints.
LEVELS_PER_CHECKPOINT = 35


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. `min_instances` and `subsampling_rate` apply to calls, not points."""

    max_depth: int = 5
    max_bins: int = 32
    min_instances: int = 1
    min_info_gain: float = 0.0
    subsampling_rate: float = 1.0


DEFAULT_TREES = TreeSettings()


def fit_encoder(points: WeightedPoints, use_cluster: bool = True) -> PipelineModel:
    """Fit the stages that assemble `features` from unscaled values and an optional cluster ID."""
    stages = fit_clusters(points).stages if use_cluster else []
    inputs = [*points.features, CLUSTER_COL] if use_cluster else list(points.features)
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=inputs, outputCol="features")]
    )


def _leaf_size_params(max_depth: int, min_calls: int, n_calls: int) -> dict[str, float]:
    """Return MLlib params requiring `min_calls` per leaf, expressed as a weight fraction."""
    if n_calls < 2 * min_calls:
        return {"maxDepth": 0}
    return {
        "maxDepth": max_depth,
        "minWeightFractionPerNode": (min_calls - 0.5) / n_calls,
    }


def fit_trees(
    encoded: DataFrame, n_calls: int, settings: TreeSettings
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared loss on encoded points of total weight `n_calls`."""
    return GBTRegressor(
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
        maxIter=N_TREES,
        stepSize=STEP_SIZE,
        maxBins=settings.max_bins,
        minInfoGain=settings.min_info_gain,
        subsamplingRate=settings.subsampling_rate,
        checkpointInterval=LEVELS_PER_CHECKPOINT // max(settings.max_depth, 1),
        seed=SEED,
        **_leaf_size_params(settings.max_depth, settings.min_instances, n_calls),
    ).fit(encoded)


def add_trees(
    encoder: PipelineModel, points: WeightedPoints, settings: TreeSettings
) -> PipelineModel:
    """Fit trees on the points and return a pipeline of the encoder stages plus the trees."""
    table = (
        points.table if settings.subsampling_rate == 1 else split_heavy_points(points)
    )
    trees = fit_trees(encoder.transform(table), points.n_calls, settings)
    return PipelineModel([*encoder.stages, trees])


def fit_response_model(
    df: DataFrame,
    settings: TreeSettings = DEFAULT_TREES,
    features: Sequence[str] = FEATURES,
    use_cluster: bool = True,
) -> PipelineModel | None:
    """Fit the model on calls or call counts with no missing features, or return None if empty."""
    points = build_weighted_points(df, features)
    return (
        None
        if points is None
        else add_trees(fit_encoder(points, use_cluster), points, settings)
    )


def fit_share_model(
    df: DataFrame,
    label_column: str,
    n_trees: int = 40,
    max_depth: int = 7,
    min_calls: int = 20,
) -> PipelineModel | None:
    """Fit a model of the probability that a boolean column is true, or return None if empty.

    A random forest averages the positive rates in its leaves, so its scores lie in [0, 1] and are
    correct on average without a calibration step.
    """
    points = build_weighted_points(df, label=label_column)
    if points is None:
        return None
    encoder = fit_encoder(points, use_cluster=False)
    forest = RandomForestRegressor(
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
        predictionCol="share",
        numTrees=n_trees,
        maxBins=64,
        featureSubsetStrategy="0.6",
        seed=SEED,
        **_leaf_size_params(max_depth, min_calls, points.n_calls),
    ).fit(encoder.transform(points.table))
    # Floating-point rounding can push the average slightly outside [0, 1].
    clamp_sql = "SELECT *, least(greatest(share, 0D), 1D) AS prediction FROM __THIS__"
    return PipelineModel([*encoder.stages, forest, SQLTransformer(statement=clamp_sql)])


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add `cluster_prediction` and `prediction` to every row of a batch or streaming DataFrame.

    Both are null if a feature is missing or there is no model.
    """
    # MLlib rejects nulls, so back up the original values and fill nulls with zero for scoring.
    backups = {name: f"_given_{name}" for name in FEATURES}
    scored = df.withColumns({backup: col(name) for name, backup in backups.items()})
    scored = scored.fillna(0, FEATURES)
    if model is not None:
        scored = model.transform(scored)
    is_complete = expr(
        " AND ".join(f"{backup} IS NOT NULL" for backup in backups.values())
    )
    outputs = (
        when(is_complete, col(name) if name in scored.columns else None)
        .cast(dtype)
        .alias(name)
        for name, dtype in ((CLUSTER_COL, "int"), ("prediction", "double"))
    )
    inputs = (col(quoted(backups.get(name, name))).alias(name) for name in df.columns)
    return scored.select(*inputs, *outputs)


def save_model(model: PipelineModel | None, path: str) -> None:
    """Save the full pipeline, overwriting any existing model.

    If `model` is None (no training data), save an empty pipeline that yields null predictions.
    """
    (model or PipelineModel([])).write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by `save_model`."""
    return PipelineModel.load(str(path))


def check_predictions_match(
    model_a: PipelineModel, model_b: PipelineModel, df: DataFrame
) -> None:
    """Raise RuntimeError if the models disagree on any row's cluster or prediction."""
    outputs = struct(CLUSTER_COL, "prediction")
    baseline = score(model_a, df).select(*FEATURES, outputs.alias("earlier"))
    n_mismatches = score(model_b, baseline).filter(outputs != col("earlier")).count()
    if n_mismatches:
        raise RuntimeError(f"the two models score {n_mismatches} rows differently")


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each input feature's share of the trees' total reduction in squared error."""
    assembler, trees = model.stages[-2:]
    importances = trees.featureImportances.toArray().tolist()
    return dict(zip(assembler.getInputCols(), importances, strict=True))
