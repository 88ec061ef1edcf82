"""Test reports on nine calls, three crashes and four scores against hand-computed values."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from sirengrid.jobs import JOBS
from sirengrid.sources.schemas import MINUTES_COL
from tests.odd_exports import call, crash, format_timestamp
from tests.support import assert_same_rows, write_exports

# Calls default to zone 1108; this override places them in the zone directly south.
IN_ZONE_1109 = {"latitude": "40.742134"}
MONDAY = dt.datetime(2019, 1, 7, 10)
DAY_27, DAY_28, NEXT_YEAR = (MONDAY + dt.timedelta(days) for days in (27, 28, 364))

# Job name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "event_class_summary": ("true", "*", [(1, 6, 1, 2, 4.0, 3, 0.5, 36.0, 0.15, 1)]),
    "crash_load_response": (
        "true",
        "*",
        [(0, 4, 3, 4.25, 4.25 - 4.6), (1, 1, 1, 1.0, 0.0), (2, 1, 1, 6.0, 6 - 4.6)],
    ),
    "zone_feature_effects": (
        "zone = 1108 AND feature = 'tavg'",
        "n_rows correlation slope intercept",
        [(4, 70 / math.sqrt(275 * 20), 70 / 275, 5 - 37.5 * 70 / 275)],
    ),
    "zone_rolling_response": (
        "zone = 1108",
        "avg_response_time window_calls window_avg_response_time",
        [(3.0, 2, 3.0), (6.0, 3, 4.0), (8.0, 2, 7.0), (3.0, 1, 3.0)],
    ),
    "zone_year_change": (
        "zone = 1108",
        "event_year year_rank minutes_change rank_change",
        [(2019, 2, None, None), (2020, 1, -2.0, -1)],
    ),
    "weather_response_bands": (
        "true",
        "rain_band temperature_band n_calls avg_response_time slow_share",
        [
            ("dry", 30, 4, 6.75, 0.25),
            ("heavy", 40, 1, 6.0, 0.0),
            ("light", 50, 1, 8.0, 0.0),
        ],
    ),
    "response_cap_impact": ("zone = 1109", "*", [(1109, 2, 1, 0.5, 10.5, 1.0, 20, 20)]),
    "hour_of_week_response": (
        "true",
        "*",
        [(1, 1, 10, 6, 6 / 7, 38 / 6, 20), (1, 7, 10, 1, 1 / 7, 6.0, 6)],
    ),
    "approx_response_quantiles": (
        "zone != 1109",
        "*",
        [(1108, 5, 240, 480, 480), (-1, 7, 240, 1200, 1200)],
    ),
    "dispatch_load_response": (
        "true",
        "*",
        [("1", 0, 4, 4.75), ("1", 1, 1, 4.0), ("2", 0, 2, 10.5)],
    ),
    "call_stage_times": (
        "true",
        "stage n_calls n_over_a_day avg_seconds median_seconds",
        [
            ("waiting", 2, 1, (3600 + 86400) / 2, 3600),
            ("travel", 8, 0, 44 * 60 / 8, 180),
            ("on_scene", 1, 0, 28 * 60.0, 28 * 60),
        ],
    ),
    "zone_neighbour_smoothing": (
        "zone IN (1107, 1108, 1110)",
        "*",
        [(1107, 0, 5, 4.6, None), (1108, 5, 6, 4.0, 3.6), (1110, 0, 1, 1.0, None)],
    ),
    "zone_activity_grid": (
        "n_calls + n_crashes > 0",
        "grid_column grid_row n_calls n_crashes",
        [(26, 16, 5, 2), (26, 17, 2, 1)],
    ),
    "response_heat_matrix": (
        "n_calls > 0",
        "event_type_value grid_row avg_response_times[26] avg_response_times[25]",
        [(1, 16, 4.6, None), (1, 17, 1.0, None)],
    ),
    "grid_resolution_sweep": (
        "cell_size >= 0.01",
        "cell_id n_calls avg_response_time",
        [(1108, 5, 4.6), (1109, 2, 10.5), (13 * 21 + 8, 7, 44 / 7)],
    ),
    "borough_response_income": (
        "event_type_value = -1",
        "*",
        [("Manhattan", -1, 184058, 7, 44 / 7, 4, 20, 1.0)],
    ),
    "crash_corridors": (
        "true",
        "n_crashes corridor_cells corridor_crashes",
        [(2, 1, 2)],
    ),
    "delivery_lateness": (
        "table_name = 'crashes'",
        "days_late n_rows cumulative_share",
        [(0, 2, 2 / 3), (27, 1, 1.0)],
    ),
    "prediction_residuals": (
        "score_id = 1",
        "*",
        [(1, 2.0, 5.0, -3.0, 2 - 5.25, -2.0)],
    ),
    "segment_error_metrics": (
        "event_class = '0' AND cluster_label != 'all'",
        "cluster_label n_rows rmse mae",
        [("0", 2, math.sqrt(5), 2.0), ("1", 2, math.sqrt(34), 5.0)],
    ),
    "prediction_margins": ("true", "*", [(0, 2, 180, 2, 0.5)]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def offset_from_monday(minutes):
        return MONDAY + dt.timedelta(minutes=minutes)

    calls = [
        call(1, MONDAY, 120, closng_ts=format_timestamp(offset_from_monday(30))),
        *(
            call(2, offset_from_monday(10), 240),
            call(3, DAY_27, 360),
            call(4, DAY_28, 480),
        ),
        call(5, NEXT_YEAR, 180),
        *(
            call(n, MONDAY, seconds, precinct="2", **IN_ZONE_1109)
            for n, seconds in ((6, 60), (7, 1200))
        ),
        call(
            8, MONDAY, add_ts=format_timestamp(offset_from_monday(-60)), arrivd_ts=None
        ),
        call(
            9,
            MONDAY,
            0,
            add_ts=format_timestamp(offset_from_monday(-5000)),
            latitude=None,
        ),
    ]
    crashes = [
        crash(1, DAY_27),
        crash(2, DAY_27),
        crash(3, MONDAY, received_at=DAY_27, **IN_ZONE_1109),
    ]
    weather_by_day = {
        MONDAY: ("0", "30"),
        DAY_27: ("0.5", "40"),
        DAY_28: ("0.25", "50"),
    }
    weather = [
        {
            "line_no": n,
            "obs_date": str(day.date()),
            "prcp": prcp,
            "tmin": degrees,
            "tmax": degrees,
        }
        for n, (day, (prcp, degrees)) in enumerate(weather_by_day.items())
    ]
    score_cols = (
        "event_type_value",
        "cluster_prediction",
        "day_of_year",
        "prediction",
        MINUTES_COL,
    )
    scores = [
        {"score_id": n, **dict(zip(score_cols, values.split(), strict=True))}
        for n, values in enumerate(
            ["0 0 1 3 4", "0 0 2 5 2", "0 1 200 4 6", "0 1 201 1 9"]
        )
    ]
    folder = tmp_path_factory.mktemp("by_hand")
    return write_exports(
        folder,
        service_calls=calls,
        crashes=crashes,
        weather_daily=weather,
        scored_calls=scores,
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the jobs concurrently, since each is small enough to leave most cores idle."""

    def run_job(name):
        condition, columns, _ = EXPECTED[name]
        return (
            JOBS[name](spark, data_dir)
            .filter(condition)
            .selectExpr(*columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2])
