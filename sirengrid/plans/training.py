"""Tuning and training the response time model, and finding out what it relies on."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sirengrid.functions.statistics import mae, rmse
from sirengrid.ml.clustering import CLUSTER_COL
from sirengrid.ml.features import (
    FEATURES,
    WEIGHT_COL,
    WeightedPoints,
    build_weighted_points,
    aggregate_call_counts,
)
from sirengrid.ml.model import (
    DEFAULT_TREES,
    TreeSettings,
    add_trees,
    feature_importances,
    fit_encoder,
    fit_response_model,
    save_model,
    score,
)
from sirengrid.ml.tuning import (
    FULL_GRID_SEARCH,
    GridSearch,
    best_settings,
    cross_validate,
    build_scores_table,
    with_fold,
)
from sirengrid.operators.evaluation import compute_error_metrics, residual
from sirengrid.operators.frame import HOLDOUT_START, has_weather, is_before
from sirengrid.plans.inputs import load_frame, load_model_rows
from sirengrid.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import PREDICTIONS
from sirengrid.sources.tables import CSV, spool

# What each variant of the ablation leaves out.
ABLATIONS = {
    "full": (),
    "without_cluster": (CLUSTER_COL,),
    "without_weather": ("tavg", "prcp"),
    "without_crashes": ("accident_count",),
    "without_enrichment": (CLUSTER_COL, "tavg", "prcp", "accident_count"),
}
ABLATION_SCHEMA = "variant string, n_train bigint, n_test bigint, rmse double, mae double, rmse_increase double"


def train_response_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    frame_dir: str | None = None,
    trees: GridSearch | TreeSettings = FULL_GRID_SEARCH,
    fmt: str = CSV,
) -> DataFrame:
    """Tune and fit the model on all calls with full weather, and predict those same calls.

    By default 32 settings compete in 7-fold cross-validation; `TreeSettings` skip the search.
    Stores `model`, `predictions` and the `tuning_scores`. The reported errors are in-sample;
    `saved_model_scoring` gives held-out ones.
    """
    frame = load_frame(spark, data_dir, frame_dir)
    out = open_output(spark, out_dir, data_dir, fmt=fmt)
    if frame_dir is None:
        # The fit and the predictions both need the frame, and reading the exports' text is costly.
        needed = [name for name in frame.columns if name in PREDICTIONS.names]
        frame = spool(frame.select(needed), "frame")
    return store_trained_model(out, frame, trees).drop("latitude", "longitude")


def model_tuning_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    frame_dir: str | None = None,
    search: GridSearch = FULL_GRID_SEARCH,
) -> DataFrame:
    """The cross-validated error of every tree setting; stores `tuning_scores` and the winner."""
    rows = with_fold(load_model_rows(spark, data_dir, frame_dir), search.n_folds)
    tallies = materialize(aggregate_call_counts(rows, "fold"))
    points = build_weighted_points(tallies)
    out = open_output(spark, out_dir, data_dir)
    return _tune(out, tallies, points, points and fit_encoder(points), search)[1]


def store_trained_model(
    out: Output, frame: DataFrame, trees: GridSearch | TreeSettings
) -> DataFrame:
    """Fit on a training frame, store the model and its predictions, and report on the fit."""
    n_folds = trees.n_folds if isinstance(trees, GridSearch) else 1
    all_tallies = materialize(aggregate_call_counts(with_fold(frame, n_folds), "fold"))
    tallies = all_tallies.filter(has_weather())
    points = build_weighted_points(tallies)
    encoder = points and fit_encoder(points)
    settings = trees
    if isinstance(trees, GridSearch):
        settings, _ = _tune(out, tallies, points, encoder, trees)
    model = points and add_trees(encoder, points, settings)

    def report() -> None:
        (dropped,) = all_tallies.filter(~has_weather()).agg(F.sum(WEIGHT_COL)).first()
        out.report(
            "training",
            dropped_for_missing_features=dropped or 0,
            settings=model and asdict(settings),
            metrics=compute_error_metrics(score(model, tallies), weight=WEIGHT_COL),
        )

    predictions = score(model, frame.filter(has_weather())).select(PREDICTIONS.names)
    return run_concurrently(
        out.spark,
        lambda: out.store("predictions", predictions),
        lambda: save_model(model, out.path("model")),
        report,
    )[0]


def _tune(
    out: Output,
    tallies: DataFrame,
    points: WeightedPoints | None,
    encoder: PipelineModel | None,
    search: GridSearch,
) -> tuple[TreeSettings, DataFrame]:
    scores = cross_validate(tallies, encoder, search)
    best = best_settings(scores)
    table = build_scores_table(out.spark, scores, points.n_calls if points else 0)
    out.write("tuning_scores", table)
    out.report("best_settings", **asdict(best), cv_rmse=scores[best])
    return best, table


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    frame_dir: str | None = None,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Rank the six features and the cluster by their share of the error that the trees remove."""
    model = fit_response_model(load_model_rows(spark, data_dir, frame_dir), trees)
    shares = {} if model is None else feature_importances(model)
    ranked = sorted(shares, key=shares.get, reverse=True)
    rows = [(name, shares[name], rank) for rank, name in enumerate(ranked, start=1)]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    frame_dir: str | None = None,
    split: str = HOLDOUT_START,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Whether the cluster, the weather and the crash counts earn their place in the model.

    Each variant is fitted on the same calls before `split` and judged on the same later ones. What
    it leaves out is also kept from its clustering. A positive `rmse_increase` means that it helped.
    """
    rows = load_model_rows(spark, data_dir, frame_dir).withColumn(
        "is_past", is_before(split)
    )
    tallies = materialize(aggregate_call_counts(rows, "is_past"))
    sizes = dict(tallies.groupBy("is_past").sum(WEIGHT_COL).collect())
    if len(sizes) < 2:
        return create_small_dataframe(spark, [], ABLATION_SCHEMA)

    def held_out_errors(left_out: tuple[str, ...]) -> tuple[float, float]:
        features = [name for name in FEATURES if name not in left_out]
        past = tallies.filter("is_past")
        later = tallies.filter("not is_past")
        model = fit_response_model(
            past, trees, features, use_cluster=CLUSTER_COL not in left_out
        )
        errors = (metric(residual(), col(WEIGHT_COL)) for metric in (rmse, mae))
        return tuple(score(model, later).agg(*errors).first())

    results = map_concurrently(spark, held_out_errors, ABLATIONS.values())
    errors = dict(zip(ABLATIONS, results, strict=True))
    table = [
        (variant, sizes[True], sizes[False], *found, found[0] - errors["full"][0])
        for variant, found in errors.items()
    ]
    return create_small_dataframe(spark, table, ABLATION_SCHEMA)
