import datetime as dt

import numpy as np
import pytest

from sirengrid.operators.proximity import find_nearest_within_radius
from sirengrid.runtime import create_small_dataframe
from tests.support import assert_same_rows

DAYS = [dt.date(2019, 5, 1), dt.date(2019, 5, 2)]
SPOTS_SCHEMA = "event_date date, lat double, lon double"


def generate_random_points(rng, count, stddev):
    points = rng.normal((40.7521, -73.9897), stddev, (count, 2)).round(7)
    return [(DAYS[int(rng.random() < 0.1)], *point) for point in points.tolist()]


def brute_force_proximity(query_points, events):
    for day, lat, lon in set(query_points):
        lats, lons, ids = np.array([event[1:] for event in events if event[0] == day]).T
        hav_lat, hav_lon = np.sin(np.radians([lats - lat, lons - lon]) / 2) ** 2
        half_chord = np.sqrt(
            hav_lat + np.cos(np.radians(lat)) * np.cos(np.radians(lats)) * hav_lon
        )
        dist_m = 2 * 6371000 * np.arcsin(half_chord)
        if dist_m.min() <= 500:
            nearest_id = ids[dist_m == dist_m.min()].min()
            yield day, lat, lon, int((dist_m <= 500).sum()), int(nearest_id), float(
                dist_m.min()
            )


@pytest.mark.parametrize("sites_per_tile", [10_000, 8])
def test_radius_search_matches_brute_force_on_dense_crashes(spark, sites_per_tile):
    rng = np.random.default_rng(3)
    duplicates = generate_random_points(rng, 1, 0) * 700
    event_points = (
        generate_random_points(rng, 900, 0.006)
        + generate_random_points(rng, 500, 0.0002)
        + duplicates
    )
    events = [
        (*point, int(n))
        for point, n in zip(event_points, rng.permutation(2100), strict=True)
    ]
    query_points = (
        generate_random_points(rng, 250, 0.012)
        + generate_random_points(rng, 50, 0.0002)
        + duplicates[:100]
    )
    actual = find_nearest_within_radius(
        create_small_dataframe(spark, query_points, SPOTS_SCHEMA),
        create_small_dataframe(spark, events, f"{SPOTS_SCHEMA}, id bigint"),
        500,
        sites_per_tile,
    )
    assert_same_rows(actual, brute_force_proximity(query_points, events))
