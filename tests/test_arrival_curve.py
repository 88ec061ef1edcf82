"""Test the arrival curve on a few calls against hand-computed values."""

from sirengrid.plans.response import arrival_curve
from tests.support import assert_same_rows, write_exports

# (call type, arrival time, closing time) for calls dispatched at 10:00.
CALLS = [
    ("FIRE", "10:02:00", None),
    ("FIRE", None, "10:02:59"),
    ("FIRE", None, "10:03:00"),
    ("FIRE", "10:05:30", "10:50:00"),
    ("FIRE", "11:30:00", None),
    ("FIRE", "09:59:59", "10:04:00"),
    ("FIRE", None, None),
    ("AMBULANCE", None, "10:00:00"),
]


def test_calls_without_arrival_are_censored_at_closing_time(spark, tmp_path):
    rows = [
        {
            "row_id": row_id,
            "typ_desc": call_type,
            "disp_ts": "01/07/2019 10:00:00 AM",
            "arrivd_ts": arrival_time and f"01/07/2019 {arrival_time} AM",
            "closng_ts": closing_time and f"01/07/2019 {closing_time} AM",
        }
        for row_id, (call_type, arrival_time, closing_time) in enumerate(CALLS)
    ]
    expected = [
        (2, 2, 1, 1, 5, 1 / 5, 1 / 3),
        (2, 3, 0, 1, 3, 1 / 5, 1 / 3),
        (2, 5, 1, 0, 2, 1 - 4 / 5 / 2, 2 / 3),
        (2, 60, 1, 0, 1, 1.0, 1.0),
        (0, 0, 0, 1, 1, 0.0, None),
    ]
    data_dir = write_exports(tmp_path, service_calls=rows)
    assert_same_rows(arrival_curve(spark, data_dir, horizon=60), expected)
