import datetime as dt
import math
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sirengrid.functions import parsing
from sirengrid.functions.categories import lookup_borough, classify_event
from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.operators.calls import with_response_time
from sirengrid.operators.zones import with_location
from sirengrid.runtime import create_small_dataframe
from tests.odd_exports import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS

EPOCH = dt.datetime(1970, 1, 1)
DATE_PATTERN = r"\d\d?/\d\d?/(19|20)\d\d"


def read(spark, reader, texts):
    df = create_small_dataframe(
        spark, enumerate(texts), "n int, text string"
    ).repartition(1)
    return [value for _, value in sorted(df.select("n", reader("text")).collect())]


def parse(text, pattern, date_format):
    try:
        return dt.datetime.strptime(
            re.fullmatch(pattern, text, re.ASCII)[0], date_format
        )
    except (TypeError, ValueError):
        return None


def plain_date(text):
    parsed = parse(text, DATE_PATTERN, "%m/%d/%Y")
    return parsed and parsed.date()


def plain_time(text):
    parsed = parse(
        text,
        DATE_PATTERN + r" \d\d?:[0-5]\d:[0-5]\d [AaPp][Mm]",
        "%m/%d/%Y %I:%M:%S %p",
    )
    return parsed and int((parsed - EPOCH).total_seconds())


def plain_number(text):
    try:
        number = float(re.fullmatch(r"[-+.eE 0-9]+", text)[0])
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def generate_single_edits(text):
    """Yield synthetic corruptions: a deletion, substitution or insertion at each position."""
    for i in range(len(text) + 1):
        yield text[:i] + text[i + 1 :]
        for character in "0123569/: -+.eEAaPpMmdT\n\t٣":
            yield text[:i] + character + text[i + 1 :]
            yield text[:i] + character + text[i:]


@pytest.mark.parametrize(
    ("reader", "plain", "odd", "valid"),
    [
        (
            parsing.read_date,
            plain_date,
            EDGE_CASE_DATES,
            ["02/28/2019", "1/5/1999", "12/31/2000"],
        ),
        (
            parsing.read_time,
            plain_time,
            EDGE_CASE_TIMESTAMPS,
            ["02/29/2020 12:05:59 AM", "1/5/1999 1:10:00 pm"],
        ),
        (
            parsing.read_number,
            plain_number,
            EDGE_CASE_NUMBERS,
            ["-73.989712", " 1.5e-3 ", "7", ".5"],
        ),
    ],
)
def test_parsers_match_python_reference(spark, reader, plain, odd, valid):
    texts = [
        *odd,
        *(edited for text in valid for edited in generate_single_edits(text)),
    ]
    actual = dict(zip(texts, read(spark, reader, texts), strict=True))
    assert actual == {text: plain(text) for text in texts}


@pytest.mark.parametrize(
    "text", ["0x1p3", "0X1.8P1", "1\x00", "\x1f1", "+NaN", "1/", "1e5F"]
)
def test_number_parser_is_stricter_than_cast(spark, text):
    assert read(spark, parsing.read_number, [text]) == [None]


def test_duration_is_difference_of_valid_timestamps(spark):
    start = "04/30/2019 12:05:59 AM"
    end = "04/30/2019 1:10:00 pm"
    days = (f"{month:02}/{day:02}" for month in range(14) for day in range(33))
    dates = [f"{day}/{year}" for day in days for year in (1899, 1900, 2000, 2019, 2100)]
    pairs = [
        *((f"{date} 11:59:01 AM", f"{date} 12:03:00 PM") for date in dates),
        *((edited, end) for edited in generate_single_edits(start)),
        *((start, edited) for edited in generate_single_edits(end)),
        *((edited, edited) for edited in generate_single_edits(start)),
        *product(EDGE_CASE_TIMESTAMPS, repeat=2),
        (f"{start}~{end}", ""),
    ]
    df = create_small_dataframe(spark, pairs, "sent string, came string")
    for start_ts, end_ts, actual in df.select(
        "*", parsing.parse_duration("sent", "came")
    ).collect():
        times = plain_time(start_ts), plain_time(end_ts)
        assert actual == (None if None in times else times[1] - times[0]), (
            start_ts,
            end_ts,
        )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2099, 12, 31)), min_size=50
    )
)
def test_timestamp_parsing_round_trips(spark, timestamps):
    texts = [ts.strftime("%m/%d/%Y %I:%M:%S %p") for ts in timestamps]
    actual = read(
        spark, lambda name: parsing.seconds_to_timestamp(parsing.read_time(name)), texts
    )
    assert actual == [ts.replace(microsecond=0) for ts in timestamps]


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            parsing.read_integer,
            {"7": 7, " 7.0": 7, "70e-1": 7, "7.5": None, "2147483648": None},
        ),
        (parsing.read_clock, {"0:00": 0, "7:38": 27480, "23:59": 86340}),
        (parsing.read_clock, {"24:00": None, "7:5": None}),
        (
            parsing.read_iso_date,
            {"2020-02-29": dt.date(2020, 2, 29), "2019-02-29": None, "2019-1-5": None},
        ),
        (
            parsing.read_zip_code,
            {" 00110 ": "00110", "00110-1234": "00110", "110": None},
        ),
    ],
)
def test_parsers_handle_valid_and_invalid_values(spark, reader, cases):
    assert read(spark, reader, cases) == list(cases.values())


def test_response_minutes_use_wall_clock_and_truncate_toward_zero(spark):
    cases = [
        ("1/5/2019 11:59:30 PM", "1/6/2019 12:05:29 AM", 5),
        ("1/5/2019 1:01:00 PM", "1/5/2019 1:00:10 PM", 0),
        ("1/5/2019 1:01:00 PM", "1/5/2019 1:00:00 PM", -1),
        ("3/10/2019 1:59:00 AM", "3/10/2019 3:01:00 AM", 62),
        ("junk", "1/5/2019 1:00:00 PM", None),
    ]
    calls = create_small_dataframe(
        spark, cases, "disp_ts string, arrivd_ts string, expected int"
    )
    for row in with_response_time(calls).collect():
        assert row.response_time_in_minutes == row.expected


def test_event_class_uses_highest_priority_keyword(spark):
    cases = {
        "AMBULANCE: FIRE": 0,
        "FIRE, VEHICLE ACCIDENT": 1,
        "GUNFIRE": 2,
        "fire": 3,
        None: 3,
    }
    assert read(spark, lambda name: classify_event(col(name)), cases) == list(
        cases.values()
    )


def test_borough_lookup_uses_first_matching_bounding_box(spark):
    points = [(40.79, -73.92), (40.5704, -74.0421), (0.0, 0.0)]
    actual = (
        spark.range(1)
        .select([lookup_borough(*map(lit, point)) for point in points])
        .first()
    )
    assert list(map(tuple, actual)) == [
        ("Bronx", 69157),
        ("Brooklyn", 114302),
        ("Unknown", 0),
    ]


def test_grid_cells_are_column_major_and_exclude_boundaries(spark):
    grid = Grid(west=0, east=1.2, south=0, north=1, cell_size=0.5)
    cases = {
        **{(0.75, 0.25): 0, (0.25, 0.25): 1, (0.75, 0.75): 2, (0.25, 1.4): 5},
        **dict.fromkeys(
            [(0.75, 0.0), (0.75, 0.5), (0.5, 0.25), (1.1, 0.25), (0.25, 1.6)]
        ),
        **dict.fromkeys([(0.25, 1e300), (-math.inf, 0.25), (None, 0.25)]),
    }
    points = create_small_dataframe(spark, cases, "lat double, lon double")
    actual = points.select(grid.cell_of(col("lat"), col("lon"))).collect()
    assert [cell for (cell,) in actual] == list(cases.values())


def test_float32_rounding_can_move_point_to_adjacent_zone(spark):
    point = create_small_dataframe(
        spark, [("40.91", "-74.245589")], "latitude string, longitude string"
    )
    zones = [
        with_location(point, narrow=use_float32).first().zone
        for use_float32 in (False, True)
    ]
    assert zones == [42, 0]


def test_grid_dimensions():
    assert (CITY_GRID.n_columns, CITY_GRID.n_rows) == (56, 42)
    assert CITY_GRID.resized(0.0025).n_cells == 223 * 168
    for cell_size in (0, 1e-7):
        with pytest.raises(ValueError, match="cells"):
            CITY_GRID.resized(cell_size)
