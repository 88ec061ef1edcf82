"""Tests for ingest, quality and analysis job outputs, and for results with no SQL equivalent."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from sirengrid.operators.calls import CallColumnMapping
from sirengrid.operators.evaluation import LINEAR_FEATURES, fit_least_squares
from sirengrid.plans import demand, ingest, maps, predictions, quality, zone_trends
from sirengrid.runtime import CSV_FILE_LIMIT
from sirengrid.sources.output import Output
from sirengrid.sources.schemas import EXPORT_SCHEMAS, MINUTES_COL
from sirengrid.sources.tables import MULTI_LINE_SETTING, TableSchemaError, read_export
from tests.odd_exports import call
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    read_csv_folder,
    read_report,
    settings,
    run_reference_sql,
    write_exports,
)


def test_uploaded_lines_are_parsed_or_quarantined(spark, odd_dir, tmp_path):
    lines = ingest.crash_files_ingest(spark, odd_dir, tmp_path).toPandas()
    valid = pd.read_parquet(tmp_path / "uploaded_crashes")
    quarantined = pd.read_parquet(tmp_path / "upload_quarantine")
    assert (len(valid), len(quarantined)) == (
        sum(lines.status == "ok"),
        sum(lines.status != "ok"),
    )
    assert valid.notna().all(axis=None)
    malformed_row = quarantined[
        (quarantined.file_id == 5) & (quarantined.line_no == 12)
    ].iloc[0]
    assert (malformed_row.reason, malformed_row.raw_line) == (
        "bad_line",
        '1/5/2019,40.7,-73.9,a"b',
    )


def test_typed_load_uses_multiple_files_and_rejects_mismatched_headers(
    spark, odd_dir, tmp_path
):
    ingest.calls_typed_load(spark, odd_dir, tmp_path)
    csv_dir = tmp_path / "calls_csv"
    assert len(list(csv_dir.glob("*.csv"))) > 1
    (csv_dir / "stranger.csv").write_text(
        ",".join(reversed(EXPORT_SCHEMAS["service_calls"].names)) + "\n"
    )
    with pytest.raises(Exception, match="stranger.csv|CSV header"):
        ingest.calls_typed_load(spark, odd_dir, csv_dir=str(csv_dir))
    (tmp_path / "other.csv").write_text("row_id,note\n1,a\n")
    with pytest.raises(TableSchemaError, match="lacks the columns"):
        ingest.calls_typed_load(spark, odd_dir, csv_dir=f"{tmp_path}/other.csv")


def test_typed_load_respects_file_size_limit_with_long_text(spark, tmp_path):
    # Synthetic long, multiline descriptions.
    calls = [call(n, typ_desc=f"{n}\n{'x' * 5000}") for n in range(400)]
    data_dir = write_exports(tmp_path / "data", service_calls=calls)
    with settings(spark, {CSV_FILE_LIMIT.setting: 30_000}):
        loaded = ingest.calls_typed_load(spark, data_dir, tmp_path / "out")
    assert (
        max(file.stat().st_size for file in tmp_path.glob("out/calls_csv/*.csv"))
        <= 30_000
    )
    assert_matches_reference(loaded, "calls_typed_load", data_dir)


def test_csv_output_respects_file_size_limit(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).withColumn("share", col("id") / 7)
    with settings(spark, {CSV_FILE_LIMIT.setting: 30_000}):
        stored = Output(spark, str(tmp_path)).store("shares", df)
    assert max(file.stat().st_size for file in tmp_path.glob("shares/*.csv")) <= 30_000
    assert_same_rows(stored, df)


def test_agency_mapping_rejects_unknown_column(spark, odd_dir, tmp_path):
    agency = ingest.Agency(
        "zip", "zip_calls", CallColumnMapping(1, 10, 11, ("postcode",))
    )
    with pytest.raises(ValueError, match="postcode"):
        ingest.agency_calls_union(spark, odd_dir, tmp_path, [agency])
    assert not list(tmp_path.iterdir())


def test_quarantined_and_valid_counts_sum_to_input_count(
    spark, odd_dir, odd_rows, tmp_path
):
    quality.call_quarantine(spark, odd_dir, tmp_path)
    quarantined = pd.read_parquet(tmp_path / "call_quarantine")
    assert list(quarantined.columns) == [
        *EXPORT_SCHEMAS["service_calls"].names,
        "reason",
    ]
    report = read_report(tmp_path, "call_quarantine")
    assert report.pop("rows") == sum(report.values()) == len(odd_rows["service_calls"])
    assert report.pop("kept") == len(
        run_reference_sql("training_frame", odd_dir).dropna()
    )
    assert report == quarantined.reason.value_counts().to_dict()


def test_crash_screening_writes_valid_and_rejected_rows_separately(
    spark, odd_dir, tmp_path
):
    quality.crash_screening(spark, odd_dir, tmp_path)
    assert pd.read_parquet(tmp_path / "crash_points").event_date.is_monotonic_increasing
    rejected = pd.read_parquet(tmp_path / "crash_quarantine")
    assert set(rejected.columns) >= {*EXPORT_SCHEMAS["crashes"].names, "status"}
    assert rejected.status.nunique() == 6


def test_prediction_analysis_writes_all_outputs_from_csv_input(
    spark, odd_dir, small_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    Output(spark, str(data_dir)).write(
        "scored_calls.csv", read_export(spark, odd_dir, "scored_calls")
    )
    predictions.prediction_analysis(spark, small_dir, out_dir)
    with settings(spark, {MULTI_LINE_SETTING: "prediction"}):
        metrics = predictions.prediction_analysis(spark, data_dir, out_dir)
    assert_matches_reference(metrics, "prediction_analysis", odd_dir)

    ranking = run_reference_sql("zone_ranking", odd_dir)
    for rank_type in ("best", "worst"):
        stored = read_csv_folder(out_dir / f"{rank_type}_zones")
        assert list(stored.zone) == list(ranking.sort_values(f"{rank_type}_rank").zone)
    query_by_table = {
        "metrics": "prediction_analysis",
        "scatter_bins": "prediction_scatter_bins",
        "residual_bins": "residual_histogram",
        "daily_series": "daily_response_series",
    }
    for table, query in query_by_table.items():
        assert sorted(read_csv_folder(out_dir / table).n_rows) == sorted(
            run_reference_sql(query, odd_dir).n_rows
        )
    assert len(read_csv_folder(out_dir / "linear_weights")) == 6


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_linear_weights_match_numpy_lstsq(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = (
        run_reference_sql("typed_score_rows", data_dir)[[*LINEAR_FEATURES, "actual"]]
        .dropna()
        .astype(float)
    )
    design_matrix = rows.drop(columns="actual").assign(intercept=1.0)
    weights = np.linalg.lstsq(design_matrix, rows.actual, rcond=None)[0].tolist()
    expected = [
        (term, weight, len(rows))
        for term, weight in zip(design_matrix, weights, strict=True)
    ]
    assert_same_rows(predictions.linear_weights(spark, data_dir), expected)


def test_linear_weights_handle_constant_and_collinear_features(spark, empty_dir):
    x = col("id")
    df = spark.range(50).withColumns(
        {"twice": 2 * x, "flat": lit(0.1), MINUTES_COL: 4 * x + 3}
    )
    weights = dict(
        fit_least_squares(df, ["id", "twice", "flat"])
        .select("term", "weight")
        .collect()
    )
    assert weights["flat"] == 0
    assert (
        weights["id"] + 2 * weights["twice"],
        weights["intercept"],
    ) == pytest.approx((4, 3))
    single_row_fit = fit_least_squares(df.limit(1), ["id"])
    assert_same_rows(single_row_fit, [("id", 0.0, 1), ("intercept", 3.0, 1)])
    assert predictions.linear_weights(spark, empty_dir).isEmpty()


def test_request_time_matrix_is_ordered_north_to_south_and_west_to_east(
    spark, empty_dir, tmp_path
):
    cells = maps.borough_income_heatmap(spark, empty_dir, tmp_path).toPandas()
    expected = cells.pivot(index="cell_lat", columns="cell_lon", values="request_time")[
        ::-1
    ]
    matrix = read_csv_folder(tmp_path / "request_time_matrix").set_index("latitude")
    assert (matrix.to_numpy() == expected.to_numpy()).all()
    assert list(matrix.columns.astype(float)) == pytest.approx(list(expected.columns))


def test_map_layer_geojson_polygons_contain_their_calls(spark, odd_dir, tmp_path):
    maps.zone_map_layer(spark, odd_dir, tmp_path)
    texts = (path.read_text() for path in (tmp_path / "zone_map").glob("*.txt"))
    features = [json.loads(line) for text in texts for line in text.splitlines()]
    assert len(features) == 2352
    calls = run_reference_sql("zoned_calls", odd_dir)
    lat = calls.zone_lat.to_numpy()
    lon = calls.zone_lon.to_numpy()
    for feature in features:
        (ring,) = feature["geometry"]["coordinates"]
        (west, south), (east, north) = ring[0], ring[2]
        assert ring == [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]
        minutes = calls[MINUTES_COL][
            (west < lon) & (lon < east) & (south < lat) & (lat < north)
        ]
        expected_mean = pytest.approx(minutes.mean()) if len(minutes) else None
        properties = feature["properties"]
        assert (properties["n_calls"], properties["avg_response_time"]) == (
            len(minutes),
            expected_mean,
        )


def test_zone_with_single_fast_call_is_not_ranked_first(spark, tmp_path):
    minutes_by_lat = {
        "40.60": [1],
        "40.65": [1, 7] * 40,
        "40.70": [1, 15] * 40,
        "40.75": [1, 23] * 40,
    }
    cases = [
        (lat, minutes) for lat, times in minutes_by_lat.items() for minutes in times
    ]
    calls = [
        call(n, seconds=60 * minutes, latitude=lat)
        for n, (lat, minutes) in enumerate(cases)
    ]
    ranking = zone_trends.zone_credible_ranking(
        spark, write_exports(tmp_path, service_calls=calls)
    )
    ranked = ranking.orderBy("best_rank").toPandas()
    assert list(ranked.avg_response_time) == [4, 1, 8, 12]
    assert list(ranked.typical_response_time**2) == pytest.approx([7, 1, 15, 23])


def test_saved_event_type_dictionary_encodes_new_calls(
    spark, small_dir, sample_dir, tmp_path
):
    demand.event_type_dictionary(spark, small_dir, tmp_path)
    saved_indices = dict(pd.read_parquet(tmp_path / "event_types").to_numpy())
    dictionary_dir = f"{tmp_path}/event_types"
    encoded = demand.event_type_dictionary(
        spark, sample_dir, dictionary_dir=dictionary_dir
    )
    actual = dict(encoded.select("typ_desc", "event_type_index").collect())
    assert actual == {name: saved_indices.get(name, -1) for name in actual}
    assert min(actual.values()) == -1 < max(actual.values())


def test_zone_baseline_reports_error_metrics(spark, sample_dir, tmp_path):
    rows = zone_trends.zone_mean_baseline(spark, sample_dir, tmp_path).toPandas()
    (metrics,) = read_report(tmp_path, "zone_mean_baseline")["metrics"]
    errors = rows[MINUTES_COL] - rows.prediction
    assert metrics["rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert metrics["mae"] == pytest.approx(errors.abs().mean())
    assert metrics["r2"] == pytest.approx(
        1 - np.mean(errors**2) / np.var(rows[MINUTES_COL])
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = run_reference_sql("typed_call_rows", data_dir).dropna(
        subset=["zone", "event_date"]
    )
    location_key = rows.lat.astype("float32") + 1j * rows.lon.astype("float32")
    rows = rows.assign(year=rows.event_date.dt.year, place=location_key)
    rows = pd.concat([rows, rows.assign(zone=-1)])
    groups = pd.concat([rows, rows.assign(year=-1)]).groupby(["zone", "year"])
    expected = groups.agg({"row_id": "size", "event_id": "nunique", "place": "nunique"})
    actual = demand.approx_distinct_events(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for zone, year, n_rows, *estimates in actual:
        expected_n_rows, *exact_counts = expected.loc[zone, year]
        assert n_rows == expected_n_rows
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
