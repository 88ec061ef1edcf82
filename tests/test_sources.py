"""Tests for reading raw source exports, CSV round trips and the typed snapshot."""

import datetime as dt
from itertools import product

import pytest

from sirengrid.jobs import JOBS
from sirengrid.operators.calls import CallColumnMapping
from sirengrid.runtime import create_small_dataframe
from sirengrid.sources.output import Output
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import (
    MULTI_LINE_SETTING,
    PARQUET,
    TableSchemaError,
    read_export,
)
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_physical_plan,
    read_report,
    settings,
)

# Synthetic exports with no IDs, whose headers and columns differ from the standard schemas.
FOREIGN_EXPORTS = {
    "service_calls": [
        "Unit No.,INCIDENT_DATE,TYP_DESC,DISP_TS,ARRIVD_TS,Latitude,Longitude",
        "a,01/05/2019,FIRE,01/05/2019 01:00:00 PM,01/05/2019 01:04:30 PM,40.7521,-73.9897",
        "b,01/06/2019,DISPUTE,01/06/2019 01:00:00 PM,01/06/2019 01:09:59 PM,40.7521,-73.9897",
        "c,01/06/2019,DISPUTE,01/06/2019 01:00:00 PM,,40.7521,-73.9897",
    ],
    "crashes": ["LONGITUDE,CRASH DATE,LATITUDE", *["-73.9897,01/05/2019,40.7521"] * 2],
    "weather_daily": [
        '"STATION","DATE","PRCP","TMAX","TMIN"',
        '"A","2019-01-05","0.5","47","41"',
        '"B","2019-01-05","0.9","50","40"',
    ],
}


@pytest.fixture
def foreign_dir(tmp_path):
    for name, lines in FOREIGN_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    return str(tmp_path)


def test_builds_training_frame_from_exports_with_source_headers(spark, foreign_dir):
    training_df = JOBS["training_frame"](spark, foreign_dir)
    actual = training_df.select(
        "row_id", "event_date", "zone", MINUTES_COL, "tavg", "accident_count"
    )
    first_date = dt.date(2019, 1, 5)
    second_date = dt.date(2019, 1, 6)
    assert_same_rows(
        actual, [(0, first_date, 1108, 4, 44.0, 2), (1, second_date, 1108, 9, None, 0)]
    )


def test_column_mapping_positions_follow_file_column_order(spark, foreign_dir):
    mapping = CallColumnMapping(
        event_type=0, dispatch=3, arrival=4, location=(5, 6), call_id="row_id"
    )
    calls = JOBS["call_response_times"](spark, foreign_dir, roles=mapping)
    assert_same_rows(calls.select("typ_desc", MINUTES_COL), [("a", 4), ("b", 9)])


def test_snapshot_tolerates_missing_optional_columns(spark, foreign_dir):
    row_counts = JOBS["typed_snapshot"](spark, foreign_dir).select(
        "table_name", "n_rows"
    )
    assert_same_rows(row_counts, [("service_calls", 3), ("crashes", 2)])


def test_stored_input_format_can_differ_from_output_format(spark, odd_dir, tmp_path):
    JOBS["crash_zone_counts"](spark, odd_dir, tmp_path, fmt=PARQUET)
    training_df = JOBS["training_frame"](
        spark, odd_dir, tmp_path, counts_dir=tmp_path / "crash_counts"
    )
    assert_matches_reference(training_df, "training_frame", odd_dir)


def test_missing_export_or_required_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(TableSchemaError, match="holds neither"):
        read_export(spark, tmp_path, "crashes")
    (tmp_path / "crashes.csv").write_text("CRASH DATE,LATITUDE\n")
    with pytest.raises(TableSchemaError, match="longitude"):
        read_export(spark, tmp_path, "crashes")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\\\n\r \t\0#a\ufeff'
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product(special_chars, repeat=n)
    ]
    rows = [(n, text, texts[-n]) for n, text in enumerate(texts)]
    df = create_small_dataframe(spark, rows, "n bigint, inner string, last string")
    assert_same_rows(Output(spark, str(tmp_path)).store("texts", df), rows)


def write_csv_with_fault(path, header, line_template, faulty_value):
    """Write 1,000 records with `faulty_value` in the 11th and CRLF endings in the second half."""
    lines = [
        line_template.format(faulty_value if n == 10 else "FINE") for n in range(1000)
    ]
    text = "\n".join([header, *lines[:500], "\r\n".join(lines[500:])])
    path.parent.mkdir()
    path.write_bytes(text.encode())
    return str(path.parent)


def write_calls(base_dir, faulty_value):
    line_template = FOREIGN_EXPORTS["service_calls"][1].replace("FIRE", "{}")
    header = FOREIGN_EXPORTS["service_calls"][0]
    return write_csv_with_fault(
        base_dir / "in" / "service_calls.csv", header, line_template, faulty_value
    )


@pytest.mark.parametrize("task_bytes", [5000, 2**27])
@pytest.mark.parametrize(
    ("street", "kept"), [("FINE", 1000), ('"OPEN', 999), ('"A" "B', 1000)]
)
def test_crash_row_counts_reconcile_for_any_partition_size(
    spark, tmp_path, street, kept, task_bytes
):
    header = "CRASH DATE,STREET,LATITUDE,LONGITUDE"
    line_template = "01/05/2019,{},40.7521,-73.9897"
    data_dir = write_csv_with_fault(
        tmp_path / "in" / "crashes.csv", header, line_template, street
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        n_partitions = read_export(spark, data_dir, "crashes").rdd.getNumPartitions()
        assert (n_partitions > 1) == (task_bytes == 5000)
        JOBS["crash_zone_counts"](spark, data_dir, tmp_path / "out")
    report = read_report(tmp_path / "out", "crash_counts")
    assert (report["kept"], report["dropped"]) == (kept, 1000 - kept)


def test_reads_multiline_calls_with_mixed_line_endings(spark, tmp_path):
    calls = JOBS["zoned_calls"](spark, write_calls(tmp_path, '"TWO\nLINES"'))
    assert_same_rows(
        calls.groupBy("typ_desc").count(), [("FINE", 999), ("TWO\nLINES", 1)]
    )


@pytest.mark.parametrize(
    ("fault", "kept"), [('"OPEN', 999), ('"A" "B', 1000), ("A,B", 999)]
)
def test_malformed_call_raises_in_multiline_mode_and_is_counted_otherwise(
    spark, tmp_path, fault, kept
):
    data_dir = write_calls(tmp_path, fault)
    with pytest.raises(Exception, match="service_calls.csv"):
        JOBS["call_response_times"](spark, data_dir, tmp_path / "out")
    with settings(spark, {MULTI_LINE_SETTING: ""}):
        JOBS["call_response_times"](spark, data_dir, tmp_path / "out")
    assert read_report(tmp_path / "out", "usable_calls") == {
        "kept": kept,
        "dropped": 1000 - kept,
    }


@pytest.fixture(scope="module")
def snapshot_dir(spark, odd_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("snapshot"))
    JOBS["typed_snapshot"](spark, odd_dir, out_dir)
    return out_dir


@pytest.mark.parametrize(
    "name",
    [
        *("training_frame", "dispatch_load_response", "call_stage_times"),
        *("nearest_crash_match", "weather_calendar_audit", "approx_frequent_locations"),
        *(
            "event_type_dictionary",
            "feature_drift",
            "delivery_lateness",
            "zip_response_profile",
        ),
        *("input_profile", "call_quarantine", "typed_snapshot"),
    ],
)
def test_job_on_snapshot_matches_reference_on_exports(
    spark, odd_dir, snapshot_dir, name
):
    assert_matches_reference(JOBS[name](spark, snapshot_dir), name, odd_dir)


def test_snapshot_scan_prunes_string_columns_and_pushes_down_filters(
    spark, snapshot_dir
):
    plan = get_physical_plan(JOBS["zone_year_change"](spark, snapshot_dir))
    assert f"LessThan({MINUTES_COL},10)" in plan
    assert (
        f"ReadSchema: struct<event_date:date,zone:int,{MINUTES_COL}:int,is_usable:boolean>"
        in plan
    )


def test_approx_distinct_counts_match_between_snapshot_and_exports(
    spark, odd_dir, snapshot_dir
):
    job = JOBS["approx_distinct_events"]
    assert_same_rows(job(spark, snapshot_dir), job(spark, odd_dir))
