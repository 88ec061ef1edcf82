"""Tests for hyperparameter search samples: bin aggregation, block splitting and per-call scoring."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, struct

from sirengrid.ml import samples, trials
from sirengrid.ml.features import WEIGHT_COL
from sirengrid.ml.model import TreeSettings
from sirengrid.ml.samples import SampleSpec, compute_bin_edges, build_sample_blocks
from sirengrid.ml.trials import Trial, compute_holdout_rmse
from sirengrid.runtime import materialize, ship_library


def create_points_df(spark, n_points, features, label):
    """Create a DataFrame of feature points, each with one call in fold 0 and two in fold 1."""
    label = label.cast("double").alias("label")
    calls = (
        struct(lit(fold).alias("fold"), label, lit(fold + 1).alias(WEIGHT_COL))
        for fold in (0, 1)
    )
    features = array(*features).cast("array<double>").alias("features")
    df = spark.range(n_points, numPartitions=3)
    ship_library(spark)
    return materialize(df.select(features, array(*calls).alias("calls")))


@pytest.mark.parametrize("n_points", [2000, 20_000])
def test_sample_row_count_depends_on_bins_not_point_count(spark, n_points):
    points = create_points_df(spark, n_points, [col("id"), col("id") % 3], lit(4))
    blocks = build_sample_blocks(
        points, compute_bin_edges(points, {20}), [SampleSpec(20, 1.0, 0)], 2, 2
    )
    (block,) = blocks.collect()
    assert (block.n_rows, len(block.draws)) == (20 * 3, 2)
    for n_calls, label_sums in map(pickle.loads, block.draws):
        assert (n_calls.sum(), label_sums.sum()) == (2 * n_points, 8 * n_points)
    n_calls, label_sums, sum_sq_deviations = pickle.loads(block.held_out)
    assert (n_calls.sum(), label_sums.sum(), sum_sq_deviations) == (
        n_points,
        4 * n_points,
        0,
    )


def test_holdout_rmse_is_independent_of_block_size_and_parallelism(spark, monkeypatch):
    features = [
        pmod(F.hash("id", lit(cardinality)), lit(cardinality))
        for cardinality in (3, 7, 400)
    ]
    label = pmod(F.hash("id"), lit(5)) + features[0] * features[1] - features[2] / 64
    points = create_points_df(spark, 3000, features, label)
    candidates = [
        TreeSettings(3, 300, 1, 0.01, 0.5),
        TreeSettings(9, 20, 10, 0.001, 0.75),
    ]
    cv_trials = [Trial(settings, fold) for settings in candidates for fold in (0, 1)]
    monkeypatch.setattr(trials, "N_TREES", 2)
    single_block_rmse = compute_holdout_rmse(points, cv_trials, 1)
    monkeypatch.setattr(samples, "ROWS_PER_BLOCK", 100)
    assert compute_holdout_rmse(points, cv_trials, 3) == pytest.approx(
        single_block_rmse, rel=1e-9
    )
