"""Tests for the model jobs: parity with reference SQL, invariants and held-out accuracy."""

import datetime as dt
import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from sirengrid.jobs import JOBS
from sirengrid.ml.features import FEATURES, build_weighted_points, aggregate_call_counts
from sirengrid.ml.model import TreeSettings, add_trees, fit_encoder, load_model, score
from sirengrid.ml.tuning import FULL_GRID_SEARCH, GridSearch, cross_validate, with_fold
from sirengrid.operators.calls import CallColumnMapping
from sirengrid.plans import clusters, forecasts, full_run, predictions, training
from sirengrid.plans.inputs import load_model_rows
from sirengrid.runtime import map_concurrently
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import TableSchemaError
from sirengrid.streaming.calls import stream_model_scoring
from tests.odd_exports import call
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    write_feed_file,
    get_physical_plan,
    read_csv_folder,
    read_report,
    stop_before_note,
    run_reference_sql,
    write_exports,
)

FEATURE_COLUMNS = list(FEATURES)
STUMP = TreeSettings(max_depth=0)
TREE = TreeSettings(max_depth=3, subsampling_rate=0.75)
SHORT_SEARCH = GridSearch(candidates=(STUMP, TREE), n_folds=3)


def index_by_row_id(df):
    df = df if isinstance(df, pd.DataFrame) else df.toPandas()
    return df.set_index("row_id", verify_integrity=True).sort_index()


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def assert_same_values(actual, expected, columns):
    pd.testing.assert_frame_equal(actual[columns], expected[columns], check_dtype=False)


@pytest.fixture(scope="module")
def frame(sample_dir):
    return index_by_row_id(run_reference_sql("training_frame", sample_dir).dropna())


@pytest.fixture(scope="module")
def points(sample_dir):
    return index_by_row_id(run_reference_sql("standardized_features", sample_dir))


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, out):
    """Run the model jobs on the sample data concurrently, as one fit leaves most cores idle."""
    job_kwargs = {
        clusters.kmeans_clusters: {},
        clusters.kmeans_k_sweep: {},
        training.model_tuning_scores: {"out_dir": out / "tuned"},
        training.train_response_model: {
            "out_dir": out / "trained",
            "trees": SHORT_SEARCH,
        },
        forecasts.saved_model_scoring: {"out_dir": out / "saved"},
        forecasts.quarterly_backtest: {"out_dir": out / "backtest"},
        forecasts.zone_prediction_map: {},
        forecasts.slow_response_risk: {},
    }
    with ThreadPoolExecutor(len(job_kwargs)) as pool:
        futures = {
            job: pool.submit(job, spark, sample_dir, **job_kwargs[job])
            for job in job_kwargs
        }
    return lambda job: futures[job].result()


def squared_distances(points, centroids):
    return ((points.to_numpy()[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def test_gbt_on_weighted_points_matches_gbt_on_individual_calls(spark):
    features = {name: pmod(F.hash("id", lit(name)), lit(2)) for name in FEATURES}
    label = pmod(F.hash("id"), lit(97)) + 20 * col("zone") * col("tavg")
    df = spark.range(900).withColumns(features).withColumn(MINUTES_COL, label)
    weighted_points = build_weighted_points(df)
    assert (weighted_points.n_points, weighted_points.n_calls) == (64, 900)
    encoder = fit_encoder(weighted_points, use_cluster=False)
    model = add_trees(
        encoder, weighted_points, TreeSettings(max_depth=4, min_instances=55)
    )
    reference_gbt = GBTRegressor(
        labelCol=MINUTES_COL, maxDepth=4, minInstancesPerNode=55
    )
    expected = reference_gbt.fit(encoder.transform(df)).transform(encoder.transform(df))
    columns = ["id", "prediction"]
    assert_same_rows(score(model, df).select(columns), expected.select(columns))


def test_kmeans_converges_and_is_independent_of_partitioning(
    spark, sample_dir, result_of, points, tmp_path
):
    actual = index_by_row_id(result_of(clusters.kmeans_clusters))
    assert actual.index.equals(points.index)
    by_cluster = points.groupby(actual.cluster_prediction)
    assert list(by_cluster.groups) == list(range(6))
    assert (
        by_cluster.size()[actual.cluster_prediction].to_numpy() == actual.cluster_size
    ).all()
    distances = squared_distances(points, by_cluster.mean())
    assigned_distances = distances[range(len(actual)), actual.cluster_prediction]
    assert actual.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95

    JOBS["training_frame"](spark, sample_dir).repartition(5).write.parquet(
        f"{tmp_path}/frame"
    )
    rerun = index_by_row_id(
        clusters.kmeans_clusters(spark, sample_dir, f"{tmp_path}/frame")
    )
    assert rerun.cluster_prediction.equals(actual.cluster_prediction)


def test_k_sweep_reports_statistics_of_converged_clusters(result_of, frame, points):
    sweep = result_of(clusters.kmeans_k_sweep).toPandas().sort_values("cluster_id")
    assert sorted(set(sweep.k)) == list(range(2, 11))
    assert set(sweep.n_rows) == {len(points)}
    for k, actual in sweep.groupby("k"):
        distances = squared_distances(points, list(actual.centre))
        nearest = distances.argmin(axis=1)
        assert list(actual.cluster_id) == list(range(k))
        assert list(actual.cluster_size) == list(np.bincount(nearest))
        assert list(actual.cost) == pytest.approx(
            np.bincount(nearest, distances.min(axis=1))
        )
        avg_minutes = frame[MINUTES_COL].groupby(nearest).mean()
        assert list(actual.avg_response_time) == pytest.approx(list(avg_minutes))
        next_cost = (
            ((points - points.groupby(nearest).transform("mean")) ** 2).to_numpy().sum()
        )
        assert next_cost > 0.99 * actual.cost.sum()


def test_full_grid_search_scores_32_candidates_with_7_folds(result_of, out, frame):
    assert (len(set(FULL_GRID_SEARCH.candidates)), FULL_GRID_SEARCH.n_folds) == (32, 7)
    scores = result_of(training.model_tuning_scores).toPandas()
    (best,) = scores[scores.is_best].itertuples()
    assert len(scores) == len(read_csv_folder(out / "tuned" / "tuning_scores")) == 32
    assert set(scores.n_rows) == {len(frame)}
    assert (scores.cv_rmse / frame[MINUTES_COL].std()).between(0.7, 1.4).all()
    assert best.cv_rmse == scores.cv_rmse.min() < 0.95 * frame[MINUTES_COL].std()
    assert read_report(out / "tuned", "best_settings")["cv_rmse"] == best.cv_rmse


def test_tuning_prefers_trees_to_constant_model(result_of, out, frame):
    result_of(training.train_response_model)
    scores = read_csv_folder(out / "trained" / "tuning_scores")
    stump, tree = scores.sort_values("max_depth").itertuples()
    assert (stump.is_best, tree.is_best, tree.n_rows) == (False, True, len(frame))
    assert stump.cv_rmse == pytest.approx(frame[MINUTES_COL].std(), rel=0.005)
    assert 0.7 < tree.cv_rmse / frame[MINUTES_COL].std() < 0.95
    assert read_report(out / "trained", "best_settings")["max_depth"] == TREE.max_depth


def fit_reference_gbt(encoded_df, settings):
    return GBTRegressor(
        labelCol=MINUTES_COL,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances,
        minInfoGain=settings.min_info_gain,
        subsamplingRate=settings.subsampling_rate,
        seed=1,
    ).fit(encoded_df)


def test_batched_cross_validation_matches_separate_mllib_fits(spark):
    features = {name: pmod(F.hash("row_id", lit(name)), lit(4)) for name in FEATURES}
    label = pmod(F.hash("row_id"), lit(29)) + 3 * col("zone") * col("tavg")
    df = (
        spark.range(2000)
        .toDF("row_id")
        .withColumns(features)
        .withColumn(MINUTES_COL, label)
    )
    df = with_fold(df.coalesce(1), 2)
    counts_df = aggregate_call_counts(df, "fold")
    encoder = fit_encoder(build_weighted_points(counts_df), use_cluster=False)
    search = GridSearch(
        [TreeSettings(4, min_instances=40), TreeSettings(2, min_info_gain=1.5)], 2
    )

    def compute_fold_rmse(trial):
        settings, fold = trial
        model = fit_reference_gbt(
            encoder.transform(df.where(col("fold") != fold)), settings
        )
        scored_df = model.transform(encoder.transform(df.where(col("fold") == fold)))
        return rmse(*np.array(scored_df.select(MINUTES_COL, "prediction").collect()).T)

    fold_rmses = map_concurrently(
        spark, compute_fold_rmse, product(search.candidates, range(2))
    )
    actual = list(cross_validate(counts_df, encoder, search).values())
    assert actual == pytest.approx(
        np.reshape(fold_rmses, (2, 2)).mean(axis=1), rel=1e-9
    )


def test_subsampling_matches_per_call_sampling_on_skewed_data(spark):
    is_hot = col("row_id") % 3 == 0
    uniform = {name: pmod(F.hash("row_id", lit(name)), lit(5)) for name in FEATURES}
    features = {
        name: when(is_hot, 4).otherwise(value) for name, value in uniform.items()
    }
    label = when(is_hot, 8).otherwise(1 + col("zone")) + pmod(F.hash("row_id"), lit(2))
    df = (
        spark.range(9000)
        .toDF("row_id")
        .withColumns(features)
        .withColumn(MINUTES_COL, label)
    )
    df = with_fold(df.coalesce(1), 3)
    counts_df = aggregate_call_counts(df, "fold")
    train_df = df.where("fold > 0")
    test_df = df.where("fold = 0")
    weighted_points = build_weighted_points(train_df)
    encoder = fit_encoder(weighted_points, use_cluster=False)
    search = GridSearch(
        [TreeSettings(subsampling_rate=rate) for rate in (0.5, 0.75)], 3
    )

    def compute_rmse_and_bias(scored_df):
        actual, predicted = np.array(
            scored_df.select(MINUTES_COL, "prediction").collect()
        ).T
        return rmse(actual, predicted), np.mean(predicted - actual)

    def assert_matches_reference(trial):
        settings, cv_rmse = trial
        reference_model = fit_reference_gbt(encoder.transform(train_df), settings)
        expected = compute_rmse_and_bias(
            reference_model.transform(encoder.transform(test_df))
        )
        actual = compute_rmse_and_bias(
            score(add_trees(encoder, weighted_points, settings), test_df)
        )
        assert (*actual, cv_rmse) == pytest.approx((*expected, expected[0]), abs=0.03)

    map_concurrently(
        spark,
        assert_matches_reference,
        cross_validate(counts_df, encoder, search).items(),
    )


def test_training_on_empty_input_overwrites_previous_model_and_scores(
    spark, empty_dir, sample_dir, result_of, out, tmp_path
):
    result_of(training.train_response_model)
    out_dir = shutil.copytree(out / "trained", tmp_path / "trained")
    assert training.train_response_model(spark, empty_dir, out_dir).isEmpty()
    scored_df = score(load_model(out_dir / "model"), load_model_rows(spark, sample_dir))
    assert scored_df.where("prediction IS NOT NULL").isEmpty()
    scores = read_csv_folder(out_dir / "tuning_scores")
    assert (
        len(scores) == 32 and scores.cv_rmse.isna().all() and scores.is_best.sum() == 1
    )


def test_cv_score_is_mean_rmse_of_held_out_folds(spark):
    features = {name: col("id") % 2 for name in FEATURES}
    df = spark.range(200).withColumns({**features, MINUTES_COL: col("id") % 7})
    df = with_fold(df.withColumnRenamed("id", "row_id"), 3)
    counts_df = aggregate_call_counts(df, "fold")
    encoder = fit_encoder(build_weighted_points(counts_df), use_cluster=False)
    (cv_rmse,) = cross_validate(
        counts_df, encoder, GridSearch([TreeSettings(max_depth=1)], 3)
    ).values()
    calls, fold_rmses = df.toPandas(), []
    for fold, held_out in calls.groupby("fold"):
        zone_means = calls[calls.fold != fold].groupby("zone")[MINUTES_COL].mean()
        fold_rmses.append(rmse(held_out[MINUTES_COL], held_out.zone.map(zone_means)))
    assert cv_rmse == pytest.approx(np.mean(fold_rmses))


def test_training_saves_best_model_and_predictions(
    spark, sample_dir, result_of, out, frame
):
    actual = index_by_row_id(result_of(training.train_response_model))
    out_dir = out / "trained"
    assert_same_values(actual, frame, [*FEATURES, MINUTES_COL])
    assert actual.groupby(FEATURE_COLUMNS).prediction.nunique().eq(1).all()
    assert (
        rmse(actual[MINUTES_COL], actual.prediction) <= 0.9 * frame[MINUTES_COL].std()
    )
    assert actual.prediction.mean() == pytest.approx(
        frame[MINUTES_COL].mean(), abs=0.25
    )

    report = read_report(out_dir, "training")
    n_incomplete = len(run_reference_sql("training_frame", sample_dir)) - len(frame)
    assert report["dropped_for_missing_features"] == n_incomplete
    assert report["metrics"][0]["rmse"] == pytest.approx(
        rmse(actual[MINUTES_COL], actual.prediction)
    )
    rescored_df = score(
        load_model(f"{out_dir}/model"), load_model_rows(spark, sample_dir)
    )
    assert_same_values(
        index_by_row_id(rescored_df), actual, ["cluster_prediction", "prediction"]
    )
    analysis_df = predictions.prediction_analysis(
        spark, sample_dir, None, f"{out_dir}/predictions"
    )
    assert_same_rows(analysis_df, [metrics.values() for metrics in report["metrics"]])


def test_training_does_not_reread_exports_for_prediction(spark, tmp_path, monkeypatch):
    day = dt.datetime(2019, 1, 1)
    weather = [
        {
            "line_no": 1,
            "obs_date": "2019-01-01",
            "prcp": "0.1",
            "tmin": "1",
            "tmax": "2",
        }
    ]
    calls = [call(n, day) for n in range(9)]
    data_dir = write_exports(tmp_path, service_calls=calls, weather_daily=weather)

    def truncate_exports_and_fit(*args):
        write_exports(tmp_path)
        return add_trees(*args)

    monkeypatch.setattr(training, "add_trees", truncate_exports_and_fit)
    scored_df = training.train_response_model(spark, data_dir, trees=STUMP)
    assert_same_rows(
        scored_df.select("row_id", "prediction"), [(n, 5.0) for n in range(9)]
    )


def test_reloaded_model_beats_mean_baseline_on_held_out_calls(result_of, out, frame):
    actual = index_by_row_id(result_of(forecasts.saved_model_scoring))
    is_train = frame.event_date < "2020-01-01"
    assert_same_values(actual, frame[~is_train], [MINUTES_COL])
    assert actual.baseline.to_numpy() == pytest.approx(
        frame[MINUTES_COL][is_train].mean()
    )
    rmses = [
        rmse(actual[MINUTES_COL], actual[name]) for name in ("prediction", "baseline")
    ]
    assert rmses[0] <= 0.95 * rmses[1]
    metrics = read_report(out / "saved", "held_out_metrics")["metrics"]
    assert [entry["predictor"] for entry in metrics] == ["model", "mean", "median"]
    assert [entry["rmse"] for entry in metrics[:2]] == pytest.approx(rmses)
    assert metrics[2]["baseline_value"] == frame[MINUTES_COL][is_train].quantile(
        0.5, "lower"
    )


def test_streaming_predictions_without_arrival_times_match_batch(
    spark, sample_dir, result_of, frame, tmp_path
):
    batch = index_by_row_id(result_of(forecasts.saved_model_scoring))
    is_train = frame.event_date < "2020-01-01"

    def read_sample_rows(name):
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    static_tables = {
        name: read_sample_rows(name) for name in ("crashes", "weather_daily")
    }
    data_dir = write_exports(
        tmp_path / "data", feeds=["service_calls"], **static_tables
    )
    calls = read_sample_rows("service_calls")
    train_ids = set(frame.index[is_train])
    pending_calls = [
        {**row, "arrivd_ts": None} for row in calls if row["row_id"] not in train_ids
    ]
    write_feed_file(
        data_dir, "service_calls", [row for row in calls if row["row_id"] in train_ids]
    )
    for offset in range(2):
        write_feed_file(data_dir, "service_calls", pending_calls[offset::2])
        streamed = index_by_row_id(
            stream_model_scoring(spark, data_dir, tmp_path / "live")
        )
    assert_same_values(streamed.loc[batch.index], batch, ["prediction"])
    assert_same_values(streamed.loc[batch.index], frame[~is_train], FEATURE_COLUMNS)
    typed_calls = run_reference_sql("typed_call_rows", sample_dir).dropna(
        subset=["zone", "typ_desc"]
    )
    assert set(streamed.index) == set(
        typed_calls.query("typ_desc != '' and event_date >= '2020'").row_id
    )
    assert streamed.prediction.isna().equals(
        streamed.tavg.isna() | streamed.prcp.isna()
    )


def test_quarterly_backtest_beats_baseline_given_enough_training_data(
    result_of, out, frame
):
    quarters = result_of(forecasts.quarterly_backtest).collect()
    starts = frame.event_date.dt.to_period("Q").dt.start_time.dt.date
    assert sorted(row.quarter_start for row in quarters) == sorted(set(starts))[1:]
    for row in quarters:
        train = frame[starts < row.quarter_start]
        test = frame[starts == row.quarter_start]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.baseline_rmse == pytest.approx(
            rmse(test[MINUTES_COL], train[MINUTES_COL].mean())
        )
        partition_dir = (
            out
            / "backtest"
            / "backtest_predictions"
            / f"quarter_start={row.quarter_start}"
        )
        stored = pd.read_parquet(partition_dir)
        assert row.model_rmse == pytest.approx(
            rmse(test[MINUTES_COL], index_by_row_id(stored).prediction)
        )
        if row.n_train >= 3000:
            assert 0.7 <= row.model_rmse / row.baseline_rmse <= 0.97


def test_prediction_map_covers_all_zones_and_correlates_with_actuals(
    result_of, sample_dir, frame
):
    zone_map = result_of(forecasts.zone_prediction_map).toPandas()
    zone_map["event_date"] = pd.to_datetime(zone_map.event_date)
    weather = (
        run_reference_sql("station_weather", sample_dir)
        .dropna()
        .query("'2020-12-25' <= event_date < '2021'")
    )
    assert len(zone_map.merge(weather)) == len(zone_map) == len(weather) * 2352 * 4
    crashes = run_reference_sql("crash_zone_counts", sample_dir).merge(weather)
    assert (
        len(zone_map.merge(crashes))
        == len(crashes) * 4
        == sum(zone_map.accident_count > 0)
    )
    join_keys = ["zone", "event_type_value"]
    weekly_means = zone_map.groupby(join_keys).prediction.mean()
    history = frame.query("event_date < '2020-12-25'").join(weekly_means, join_keys)
    assert history.prediction.corr(history[MINUTES_COL]) >= 0.3


def test_slow_response_risk_is_calibrated_and_meets_min_auc(result_of, sample_dir):
    actual = index_by_row_id(result_of(forecasts.slow_response_risk))
    held_out = index_by_row_id(
        run_reference_sql("calls_with_weather", sample_dir)
        .dropna()
        .query("event_date >= '2020'")
    )
    assert actual.is_slow.equals(held_out[MINUTES_COL] >= 10)
    probs = actual.slow_probability
    assert probs.between(0, 1).all()
    assert probs.mean() == pytest.approx(actual.is_slow.mean(), abs=0.05)
    positives = probs[actual.is_slow].to_numpy()
    negatives = probs[~actual.is_slow].to_numpy()
    auc = np.greater.outer(positives, negatives).mean()
    assert auc >= 0.65


def test_scoring_prunes_unused_columns(result_of):
    plan = get_physical_plan(result_of(forecasts.slow_response_risk))
    assert "arrivd_ts" in plan and "closng_ts" not in plan


@pytest.fixture(scope="module")
def rainy_dir(tmp_path_factory):
    """Write synthetic exports in which response time depends only on precipitation."""
    rng = np.random.default_rng(6)
    days = [dt.datetime(2019, 1, 1) + dt.timedelta(days=n) for n in range(600)]
    rain = rng.integers(0, 2, len(days)).tolist()
    weather = [
        {
            "line_no": n,
            "obs_date": str(day.date()),
            "prcp": str(rain[n]),
            "tmin": "1",
            "tmax": "2",
        }
        for n, day in enumerate(days)
    ]
    calls = [call(n, day, 120 + 300 * rain[n]) for n, day in enumerate(days)]
    data_dir = tmp_path_factory.mktemp("rain")
    return write_exports(data_dir, service_calls=calls, weather_daily=weather)


def test_importance_and_ablation_identify_predictive_feature(spark, rainy_dir):
    importance_df = training.model_feature_importance(spark, rainy_dir)
    ranking = importance_df.orderBy("importance_rank").collect()
    assert len(ranking) == 7
    assert (ranking[0].feature, ranking[0].importance) == ("prcp", pytest.approx(1))
    ablation_df = training.feature_group_ablation(spark, rainy_dir)
    rmse_increase = dict(ablation_df.select("variant", "rmse_increase").collect())
    assert rmse_increase["without_weather"] > 2
    assert (
        rmse_increase["without_crashes"]
        == pytest.approx(0)
        == rmse_increase["without_cluster"]
    )


@pytest.mark.parametrize("n_days", [1, 3, 6])
def test_clustering_and_training_handle_small_skewed_input(spark, tmp_path, n_days):
    days = [dt.datetime(2019, 1, 1) + dt.timedelta(days=3**n) for n in range(n_days)]
    weather = [
        {
            "line_no": n,
            "obs_date": str(day.date()),
            "prcp": "0.1",
            "tmin": "1",
            "tmax": "2",
        }
        for n, day in enumerate(days)
    ]
    calls = [call(n, day) for n, day in enumerate(days + days[1:2] * 40)]
    data_dir = write_exports(tmp_path, service_calls=calls, weather_daily=weather)
    assert (
        clusters.kmeans_clusters(spark, data_dir)
        .toPandas()
        .cluster_prediction.nunique()
        == n_days
    )
    assert clusters.kmeans_k_sweep(spark, data_dir).count() == sum(range(2, n_days + 1))
    actual = training.train_response_model(
        spark, data_dir, trees=SHORT_SEARCH
    ).toPandas()
    assert list(actual.prediction) == pytest.approx([5] * len(calls), abs=0.25)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "kmeans_clusters",
            "kmeans_k_sweep",
            "train_response_model",
            "saved_model_scoring",
        ),
        *("quarterly_backtest", "zone_prediction_map", "slow_response_risk"),
        *("model_feature_importance", "feature_group_ablation", "stream_model_scoring"),
        "full_run_zone_report",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_resumed_full_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    with stop_before_note("stages/training_frame"):
        full_run.full_run_zone_report(spark, small_dir, tmp_path)
    completed_mtimes = get_data_file_mtimes(tmp_path / "zoned_calls")
    interrupted_mtimes = get_data_file_mtimes(tmp_path / "training_frame")
    resumed_df = full_run.full_run_zone_report(spark, small_dir, tmp_path)
    assert get_data_file_mtimes(tmp_path / "zoned_calls") == completed_mtimes
    assert get_data_file_mtimes(tmp_path / "training_frame") != interrupted_mtimes
    assert_same_rows(resumed_df, full_run.full_run_zone_report(spark, small_dir))
    assert {"model", "predictions", "worst_zones", "metrics"} < {
        p.name for p in tmp_path.iterdir()
    }

    report = resumed_df.toPandas().set_index("zone").sort_index()
    by_zone = run_reference_sql("training_frame", small_dir).dropna().groupby("zone")
    assert list(report.n_rows) == list(by_zone.size())
    assert list(report.avg_response_time) == pytest.approx(
        list(by_zone[MINUTES_COL].mean())
    )
    assert list(report.avg_latitude) == pytest.approx(list(by_zone.latitude.mean()))
    assert report.sort_values(
        ["avg_prediction", "zone"]
    ).best_rank.is_monotonic_increasing
    assert report.avg_prediction.corr(report.avg_response_time) > 0

    with pytest.raises(ValueError, match="other inputs or settings"):
        full_run.full_run_zone_report(
            spark, small_dir, tmp_path, full_run.RunSettings(cap=5)
        )


def test_full_run_validates_inputs_before_writing(spark, small_dir, tmp_path):
    crashes_path = f"{small_dir}/crashes.parquet"
    with pytest.raises(TableSchemaError, match="obs_date"):
        full_run.full_run_zone_report(
            spark, small_dir, tmp_path, weather_path=crashes_path
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "lost", ["incident_date", "typ_desc", "disp_ts", "arrivd_ts", "longitude"]
)
def test_full_run_rejects_calls_with_missing_column(spark, small_dir, tmp_path, lost):
    path = f"{tmp_path}/calls.parquet"
    out = tmp_path / "out"
    pq.write_table(
        pq.read_table(f"{small_dir}/service_calls.parquet").drop_columns(lost), path
    )
    with pytest.raises(TableSchemaError, match=lost):
        full_run.full_run_zone_report(spark, small_dir, out, calls_path=path)
    positional_settings = full_run.RunSettings(
        roles=CallColumnMapping(11, 14, 15, (17, 18))
    )
    with pytest.raises(TableSchemaError):
        full_run.full_run_zone_report(
            spark, small_dir, out, positional_settings, calls_path=path
        )
    assert not out.exists()
