"""Test the geodesic jobs against numerical integration of the geodesic equations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from sirengrid.operators.geodesy import with_destination_point
from sirengrid.plans import maps
from sirengrid.runtime import create_small_dataframe
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_report,
    run_reference_sql,
)

RADIUS, FLATTENING = 6378137.0, 1 / 298.257223563
HALF_DIAGONAL = 1000 / math.sqrt(2)
CORNERS = {"ne": 45, "se": 135, "sw": 225, "nw": 315}


def integrate_geodesic(lat, lon, bearing, distance_m, steps=64):
    """Compute the destination by Runge-Kutta integration of latitude, longitude and azimuth."""
    e2 = FLATTENING * (2 - FLATTENING)

    def derivatives(state):
        phi, _, azimuth = state
        w = np.sqrt(1 - e2 * np.sin(phi) ** 2)
        dlon = np.sin(azimuth) * w / (RADIUS * np.cos(phi))
        return np.array(
            [np.cos(azimuth) * w**3 / (RADIUS * (1 - e2)), dlon, dlon * np.sin(phi)]
        )

    state, h = np.radians(np.broadcast_arrays(lat, lon, bearing)), distance_m / steps
    for _ in range(steps):
        k1 = derivatives(state)
        k2 = derivatives(state + h / 2 * k1)
        k3 = derivatives(state + h / 2 * k2)
        state = state + h / 6 * (k1 + 2 * k2 + 2 * k3 + derivatives(state + h * k3))
    return np.degrees(state[0]), wrap_longitude(np.degrees(state[1]))


def wrap_longitude(lon):
    return (lon + 180) % 360 - 180


def read_valid_areas(data_dir):
    areas = pd.read_parquet(f"{data_dir}/service_areas.parquet").drop(
        columns="area_name"
    )
    areas = areas.apply(pd.to_numeric, errors="coerce")
    has_valid_center = (areas.center_lat.abs() <= 80) & (areas.center_lon.abs() <= 180)
    return list(
        areas[has_valid_center & areas.side_km.isin(range(1, 501))].itertuples(
            index=False
        )
    )


def compute_expected_cells(data_dir):
    origins = {"nw": (315, 135, HALF_DIAGONAL), "se": (135, 315, 1000)}
    grids = []
    for area_id, lat, lon, side_km in read_valid_areas(data_dir):
        for origin, (outward_bearing, inward_bearing, inset_m) in origins.items():
            area_corner = integrate_geodesic(
                lat, lon, outward_bearing, side_km * HALF_DIAGONAL
            )
            lat0, lon0 = integrate_geodesic(*area_corner, inward_bearing, inset_m)
            cell_ids = np.arange(int(side_km) ** 2)
            lon_offsets = cell_ids % side_km / 111 / np.cos(np.radians(lat0))
            centers = lat0 - cell_ids // side_km / 111, wrap_longitude(
                lon0 + lon_offsets
            )
            grid = {"area_id": area_id, "grid_origin": origin, "cell_id": cell_ids}
            grid["cell_lat"], grid["cell_lon"] = centers
            for name, bearing in CORNERS.items():
                corners = integrate_geodesic(*centers, bearing, HALF_DIAGONAL, 2)
                grid[f"{name}_lat"], grid[f"{name}_lon"] = corners
            grids.append(pd.DataFrame(grid))
    return pd.concat(grids)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_destination_point_over_long_distances_across_latitudes(spark):
    latitudes = (-80.0, 0.0, 41.0, 80.0)
    cases = [
        (lat, 179.0, bearing, 353_553.0) for lat in latitudes for bearing in (45, 225)
    ]
    df = create_small_dataframe(
        spark, cases, "a_lat double, a_lon double, bearing int, metres double"
    )
    for row in with_destination_point(
        df, "a", col("bearing"), col("metres"), "b"
    ).collect():
        assert row[4:] == pytest.approx(
            integrate_geodesic(*row[:4], steps=1000), abs=1e-10, rel=0
        )


def test_square_corners(spark, data_dir):
    expected = [
        (
            area_id,
            bearing,
            *map(float, integrate_geodesic(lat, lon, bearing, side_km * HALF_DIAGONAL)),
        )
        for area_id, lat, lon, side_km in read_valid_areas(data_dir)
        for bearing in CORNERS.values()
    ]
    assert_same_rows(maps.geodesic_square_corners(spark, data_dir), expected)


def test_grid_cells(spark, data_dir):
    key_cols = ["area_id", "grid_origin", "cell_id"]
    actual = (
        maps.geodesic_grid(spark, data_dir)
        .toPandas()
        .sort_values(key_cols, ignore_index=True)
    )
    expected = compute_expected_cells(data_dir).sort_values(key_cols, ignore_index=True)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=2e-11
    )


def test_rejected_areas_are_reported(spark, odd_dir, tmp_path):
    maps.geodesic_grid(spark, odd_dir, tmp_path)
    problem_counts = (
        read_csv_folder(tmp_path / "rejected_areas").problem.value_counts().to_dict()
    )
    assert problem_counts == {"bad_side": 3, "bad_latitude": 2, "bad_longitude": 2}
    assert read_report(tmp_path, "geodesic_grid") == {"areas": 14, "rejected": 7}


def test_calls_are_counted_in_every_containing_cell(spark, data_dir):
    calls = run_reference_sql("zoned_calls", data_dir)
    lat = calls.zone_lat.to_numpy()
    lon = calls.zone_lon.to_numpy()
    expected = []
    for cell in (
        compute_expected_cells(data_dir).query("grid_origin == 'nw'").itertuples()
    ):
        lat_fraction = (lat - cell.sw_lat) / (cell.nw_lat - cell.sw_lat)
        west_lon = cell.sw_lon + lat_fraction * (cell.nw_lon - cell.sw_lon)
        east_lon = cell.se_lon + lat_fraction * (cell.ne_lon - cell.se_lon)
        in_cell = (
            (0 < lat_fraction)
            & (lat_fraction < 1)
            & (west_lon < lon)
            & (lon < east_lon)
        )
        if in_cell.any():
            minutes = calls.response_time_in_minutes[in_cell]
            expected.append(
                (cell.area_id, cell.cell_id, len(minutes), float(minutes.mean()))
            )
    assert sum(row[2] for row in expected) > len(calls)
    assert_same_rows(maps.geodesic_cell_response(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    for job in (
        maps.geodesic_grid,
        maps.geodesic_square_corners,
        maps.geodesic_cell_response,
    ):
        assert job(spark, empty_dir).isEmpty()
