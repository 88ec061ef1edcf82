"""Tune tree hyperparameters with cross-validation."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product, starmap
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sirengrid.ml.clustering import SEED
from sirengrid.ml.features import FEATURES, WEIGHT_COL
from sirengrid.ml.model import TreeSettings
from sirengrid.ml.trials import Trial, compute_holdout_rmse
from sirengrid.runtime import materialize, materialize_with_size, create_small_dataframe
from sirengrid.sources.schemas import MINUTES_COL

# Grid over max depth, max bins, min calls per leaf, min gain per split and subsampling rate.
SEARCH_GRID = tuple(
    starmap(
        TreeSettings, product((5, 10), (20, 40), (1, 10), (0.01, 0.001), (0.5, 0.75))
    )
)

# Every sampling task writes a shuffle block for every sample partition, so the task count grows
# only with the square root of the point count: sqrt(n_points) divided by this value.
SQRT_POINTS_PER_TASK = 25

SCORES_SCHEMA = (
    "max_depth int, max_bins int, min_instances int, min_info_gain double, "
    "subsampling_rate double, n_rows bigint, cv_rmse double, is_best boolean"
)


@dataclass(frozen=True)
class GridSearch:
    """Candidate hyperparameters and the number of cross-validation folds."""

    candidates: Sequence[TreeSettings] = SEARCH_GRID
    n_folds: int = 7


FULL_GRID_SEARCH = GridSearch()

Scores = dict[TreeSettings, float | None]


def with_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign each call a `fold` from a seeded hash of its ID, so task retries are deterministic."""
    return df.withColumn("fold", pmod(xxhash64(lit(SEED), "row_id"), lit(n_folds)))


def cross_validate(
    call_counts: DataFrame, encoder: PipelineModel | None, search: GridSearch
) -> Scores:
    """Return each candidate's mean held-out RMSE over the folds of the materialized call counts.

    Empty folds are skipped, and with fewer than two folds every score is None. All candidates and
    folds are fitted together, in one pass over the points for each level of each tree.
    """
    folds = sorted(fold for (fold,) in call_counts.select("fold").distinct().collect())
    if len(folds) < 2:
        return dict.fromkeys(search.candidates)

    calls = struct("fold", col(MINUTES_COL).cast("double").alias("label"), WEIGHT_COL)
    points = call_counts.groupBy(*FEATURES).agg(
        sort_array(collect_list(calls)).alias("calls")
    )
    features = vector_to_array("features").alias("features")
    points, n_points, _ = materialize_with_size(
        encoder.transform(points).select(features, "calls")
    )
    n_tasks = _n_tasks(n_points)
    points = materialize(
        points.repartition(n_tasks, "features").sortWithinPartitions("features")
    )

    trials = [Trial(settings, fold) for fold in folds for settings in search.candidates]
    n_cores = min(n_tasks, points.sparkSession.sparkContext.defaultParallelism)
    rmse_by_trial = compute_holdout_rmse(points, trials, n_cores)
    return {
        settings: fmean(rmse_by_trial[Trial(settings, fold)] for fold in folds)
        for settings in search.candidates
    }


def _n_tasks(n_points: int) -> int:
    """Return a power-of-two task count, so the last wave of tasks rarely leaves most cores idle."""
    return 2 ** max(round(math.log2(math.sqrt(n_points) / SQRT_POINTS_PER_TASK)), 0)


def best_settings(scores: Scores) -> TreeSettings:
    """Return the candidate with the lowest RMSE, taking the first on a tie or if none is scored."""
    return min(scores, key=lambda settings: scores[settings] or 0.0)


def build_scores_table(spark: SparkSession, scores: Scores, n_calls: int) -> DataFrame:
    """Build a table with one row per candidate, including its RMSE and an `is_best` flag."""
    best = best_settings(scores)
    rows = [
        (*astuple(settings), n_calls, rmse, settings == best)
        for settings, rmse in scores.items()
    ]
    return create_small_dataframe(spark, rows, SCORES_SCHEMA).coalesce(1)
