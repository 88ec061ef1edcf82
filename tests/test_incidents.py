"""Test imputing coordinates from other calls and linking calls into incidents."""

import datetime as dt
import random
from itertools import product
from unittest.mock import patch

import pandas as pd
import pytest

from sirengrid.operators.joins import lookup
from sirengrid.plans.incidents import call_point_repair, incident_call_linking
from tests.odd_exports import HOT_POINT, call, format_timestamp
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    count_largest_sort_rows,
    settings,
    write_exports,
)

BEFORE_MIDNIGHT = dt.datetime(2019, 5, 31, 23, 50)
METRES_PER_DEGREE = 111_194.9


def make_offset_call(row_id, offset_seconds, north_m, east_m=0.0, **overrides):
    call_time = BEFORE_MIDNIGHT + dt.timedelta(seconds=offset_seconds)
    defaults = {
        "radio_code": "7",
        "add_ts": format_timestamp(call_time),
        "latitude": str(40.75 + north_m / METRES_PER_DEGREE),
        "longitude": str(-73.9 + east_m / METRES_PER_DEGREE),
    }
    return call(row_id, call_time, **defaults | overrides)


def test_repair_uses_most_frequent_coordinates_of_nearest_position(spark, tmp_path):
    valid = [
        ("0", "0", "40.7"),
        ("0", "0", "40.8"),
        ("0", "0", "40.8"),
        ("30", "-40", "40.6"),
    ]
    invalid = [
        ("0.0", "0", "0"),
        ("15", "-20", None),
        ("-26", "0", "x"),
        ("1.5", "0", None),
    ]
    calls = [
        call(n, geo_x=x, geo_y=y, latitude=lat)
        for n, (x, y, lat) in enumerate(valid + invalid)
    ]
    data_dir = write_exports(tmp_path / "data", service_calls=calls)
    result_df = call_point_repair(spark, data_dir, tmp_path / "out")[
        "row_id", "status", "map_distance"
    ]
    expected = [(4, "same_place", 0.0), (5, "nearby", 25.0), (6, "no_match", None)]
    assert_same_rows(result_df, [*expected, (7, "no_position", None)])
    stored = pd.read_parquet(tmp_path / "out" / "repaired_calls").sort_values("row_id")
    assert list(stored.latitude) == [
        "40.7",
        "40.8",
        "40.8",
        "40.6",
        "40.8",
        "40.8",
        "x",
        None,
    ]
    assert list(stored.repair_status.notna()) == [False] * 4 + [True] * 4
    assert set(stored.longitude[:4]) == {HOT_POINT[1]}


def test_repair_does_not_sort_candidate_pairs_for_dense_positions(spark, tmp_path):
    # Each position missing coordinates has hundreds of candidates in range and a tie for nearest.
    missing = set(product(range(-20, 20, 4), repeat=2))
    calls = [
        call(
            n,
            geo_x=str(x),
            geo_y=str(y),
            latitude=None if (x, y) in missing else f"40.7{n:04}",
        )
        for n, (x, y) in enumerate(product(range(-20, 20), repeat=2))
    ]
    data_dir = write_exports(tmp_path, service_calls=calls)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch("sirengrid.plans.incidents.lookup", wraps=lookup) as lookup_spy,
    ):
        assert_matches_reference(
            call_point_repair(spark, data_dir), "call_point_repair", data_dir
        )
        lookup_df = lookup_spy.call_args.args[1]
        assert count_largest_sort_rows(lookup_df) <= len(calls)


@pytest.mark.parametrize("reach", [-1, 0, 5, 100_000])
def test_repair_preserves_null_positions_and_duplicate_ids_at_any_radius(
    spark, tmp_path, reach
):
    known = [
        (1, "0", "0", "40.75"),
        (2, None, "0", "40.625"),
        (3, None, None, "40.625"),
    ]
    missing = [(4, "0", "0", None), (5, "3", "4", ""), (6, "0", "90000", None)] * 2
    no_position = [(7, None, "0", None), (8, None, None, None), (9, "", "", None)]
    calls = [
        call(n, geo_x=x, geo_y=y, latitude=lat)
        for n, x, y, lat in known + missing + no_position
    ]
    result_df = call_point_repair(
        spark, write_exports(tmp_path, service_calls=calls), reach=reach
    )
    expected = [
        (
            (n, status, 40.75, distance)
            if distance <= reach
            else (n, "no_match", None, None)
        )
        for n, status, distance in [
            (4, "same_place", 0.0),
            (5, "nearby", 5.0),
            (6, "nearby", 9e4),
        ]
        * 2
    ]
    expected += [(n, "no_position", None, None) for n in (7, 8, 9)]
    assert_same_rows(
        result_df["row_id", "status", "latitude", "map_distance"], expected
    )


def test_linking_chains_across_midnight_within_time_and_distance_limits(
    spark, tmp_path
):
    calls = [
        make_offset_call(
            1,
            0,
            0,
            arrivd_ts=format_timestamp(BEFORE_MIDNIGHT - dt.timedelta(seconds=1)),
        ),
        *(
            make_offset_call(2, 900, 199.9),
            make_offset_call(3, 1800, 399.8),
            make_offset_call(4, 2701, 399.8),
        ),
        *(
            make_offset_call(5, 0, -200.1),
            make_offset_call(6, 0, 0, radio_code="8"),
            make_offset_call(7, 0, 0, add_ts=None),
        ),
        *(make_offset_call(8, 0, 0), make_offset_call(9, 0, 5000, event_id=8)),
    ]
    result_df = incident_call_linking(
        spark, write_exports(tmp_path, service_calls=calls)
    )
    expected = [(n, 1, 3, 1200) for n in (1, 2, 3)] + [
        (n, n, 1, 300) for n in (4, 5, 6, 8)
    ]
    assert_same_rows(result_df.drop("first_call_at"), [*expected, (7, 7, 1, None)])


def test_linking_of_nearby_clusters_matches_all_pairs_reference(spark, tmp_path):
    rng, offsets = random.Random(3), [(0, 0.0, 0.0)] * 150
    for _ in range(60):
        seconds, north_m, east_m = (
            rng.randrange(9000),
            rng.uniform(0, 1500),
            rng.uniform(0, 1500),
        )
        offsets += [
            (
                seconds + rng.randrange(200),
                north_m + rng.uniform(0, 60),
                east_m + rng.uniform(0, 60),
            )
            for _ in range(12)
        ]
    calls = [
        make_offset_call(n, *offset)
        for n, offset in enumerate(rng.sample(offsets, len(offsets)))
    ]
    data_dir = write_exports(tmp_path, service_calls=calls)
    assert_matches_reference(
        incident_call_linking(spark, data_dir), "incident_call_linking", data_dir
    )
