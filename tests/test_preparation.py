"""Tests for the outputs, reports and input validation of the preparation stages."""

import datetime as dt
import math
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from sirengrid.functions.grid import Grid
from sirengrid.operators.calls import CITY_COLUMN_MAPPING, CallColumnMapping
from sirengrid.operators.weather import build_daily_weather
from sirengrid.plans import influences, preparation
from sirengrid.runtime import materialize, create_small_dataframe
from sirengrid.sources import schemas
from sirengrid.sources.output import Output
from sirengrid.sources.shards import read_shards, with_shard
from sirengrid.sources.tables import PARQUET, TableSchemaError, read_export
from tests.odd_exports import call, crash
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_data_file_mtimes,
    read_csv_folder,
    read_report,
    run_reference_sql,
    write_exports,
)


@pytest.fixture(scope="module")
def chain(spark, odd_dir, tmp_path_factory):
    """Run the stages in sequence, each reading the CSV output of its upstream stage."""
    out = tmp_path_factory.mktemp("chain")
    preparation.crash_zone_counts(spark, odd_dir, out)
    preparation.call_response_times(spark, odd_dir, out)
    preparation.call_shards(spark, odd_dir, out, calls_dir=f"{out}/usable_calls")
    preparation.zoned_calls(spark, odd_dir, out, shards_dir=f"{out}/call_shards")
    preparation.calls_with_weather(spark, odd_dir, out, shards_dir=f"{out}/zoned_calls")
    return out


def test_frame_from_stage_outputs_matches_reference(
    spark, odd_dir, empty_dir, chain, tmp_path
):
    inputs = {
        "shards_dir": f"{chain}/calls_with_weather",
        "counts_dir": f"{chain}/crash_counts",
    }
    frame = preparation.training_frame(spark, empty_dir, tmp_path, **inputs)
    assert_matches_reference(frame, "training_frame", odd_dir)
    report = read_report(tmp_path, "training_frame")
    assert (
        sum(report[f"shard_{n}"] for n in range(4)) - report["over_cap"]
        == frame.count()
    )
    correlations = influences.feature_correlations(
        spark, empty_dir, f"{tmp_path}/training_frame"
    )
    assert_matches_reference(correlations, "feature_correlations", odd_dir)


def test_report_row_counts_reconcile(odd_dir, odd_rows, chain):
    crashes = read_report(chain, "crash_counts")
    calls = read_report(chain, "usable_calls")
    assert (
        crashes["kept"]
        == run_reference_sql("crash_zone_counts", odd_dir).accident_count.sum()
    )
    assert crashes["kept"] + crashes["dropped"] == len(odd_rows["crashes"])
    assert calls["kept"] == len(run_reference_sql("call_response_times", odd_dir))
    assert calls["kept"] + calls["dropped"] == len(odd_rows["service_calls"])
    assert sum(read_report(chain, "call_shards").values()) == calls["kept"]
    zoned = read_report(chain, "zoned_calls")
    assert sum(zoned.values()) == calls["kept"]
    assert zoned["dropped_for_date"] > 0 and zoned["dropped_for_point"] > 0


def test_crash_counts_are_written_in_descending_order(chain):
    assert read_csv_folder(
        chain / "crash_counts"
    ).accident_count.is_monotonic_decreasing


def test_duplicate_weather_dates_are_reported_or_rejected(spark, odd_dir, chain):
    dates = (
        run_reference_sql("typed_weather_rows", odd_dir)
        .query("weather_source == 'daily'")
        .event_date
    )
    duplicates = sorted(dates[dates.duplicated()].dt.strftime("%Y-%m-%d"))
    assert read_report(chain, "calls_with_weather")["repeated_dates"] == duplicates
    with pytest.raises(ValueError, match=duplicates[0]):
        preparation.calls_with_weather(spark, odd_dir, refuse_repeats=True)


def with_read_counter(df, accumulator):
    """Return the rows unchanged, incrementing the accumulator each time a row is read."""
    return df.where(
        udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


def test_weather_is_scanned_once_for_join_and_report(spark, odd_dir, chain, tmp_path):
    raw_df = read_export(spark, odd_dir, "weather_daily")
    n_read = spark.sparkContext.accumulator(0)
    calls = read_shards(spark, f"{chain}/zoned_calls", schemas.ZONED_CALLS)
    weather = build_daily_weather(with_read_counter(raw_df, n_read))
    preparation.store_calls_with_weather(Output(spark, str(tmp_path)), calls, weather)
    assert n_read.value == raw_df.count()


def test_crash_counts_are_rescanned_only_for_sorting(spark, tmp_path, monkeypatch):
    days = [dt.datetime(year, 1, day) for year in (2017, 2019) for day in range(1, 11)]
    data_dir = write_exports(
        tmp_path, crashes=[crash(n, day) for n, day in enumerate(days)]
    )
    n_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        preparation,
        "materialize",
        lambda df: with_read_counter(materialize(df), n_read),
    )
    assert preparation.crash_zone_counts(spark, data_dir).count() == 10
    # Ten count rows plus one aggregate row for all crashes that are too old. Each is read
    # twice, because the sort first samples its input to pick range partition boundaries.
    assert n_read.value == 2 * 11


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_stage_reports_handle_nulls_duplicates_and_empty_input(spark, tmp_path, copies):
    crashes = [
        crash(1),
        crash(2, crash_date=None),
        crash(3, latitude=None),
        crash(4, latitude="0"),
    ]
    crashes += [crash(n, dt.datetime(2017, 1, n)) for n in (5, 6)]
    weather = [{"line_no": 1, "obs_date": "2019-03-10", "prcp": "0.5"}, {"line_no": 2}]
    data_dir = write_exports(
        tmp_path / "data",
        service_calls=[call(1), call(2, typ_desc=None)] * copies,
        crashes=crashes * copies,
        weather_daily=weather * copies,
    )
    frame = preparation.staged_training_frame(spark, data_dir, out := tmp_path / "out")
    assert_same_rows(
        frame["row_id", "prcp", "accident_count"], [(1, 0.5, copies)] * copies
    )
    reasons = {
        "missing_field": 2 * copies,
        "too_old": 2 * copies,
        "zero_latitude": copies,
    }
    expected = {
        "kept": copies,
        "dropped": 5 * copies,
        "reasons": reasons if copies else {},
    }
    assert read_report(out, "crash_counts") == expected
    duplicate_dates = read_report(out, "calls_with_weather")["repeated_dates"]
    assert duplicate_dates == (["2019-03-10"] if copies > 1 else [])


def test_supports_csv_exports(spark, odd_dir, tmp_path):
    for name in ("service_calls", "crashes", "weather_daily"):
        Output(spark, str(tmp_path)).write(
            f"{name}.csv", read_export(spark, odd_dir, name)
        )
    assert_matches_reference(
        preparation.training_frame(spark, tmp_path), "training_frame", odd_dir
    )


def test_rerun_overwrites_output(spark, odd_dir, small_dir, tmp_path):
    for name in ("crash_zone_counts", "zoned_calls"):
        job = getattr(preparation, name)
        job(spark, odd_dir, tmp_path)
        assert_matches_reference(job(spark, small_dir, tmp_path), name, small_dir)


def test_rejects_output_path_overlapping_input(spark, odd_dir):
    for out_dir in (odd_dir, f"{odd_dir}/out", f"file:{odd_dir}/.."):
        with pytest.raises(ValueError, match="overlaps"):
            preparation.crash_zone_counts(spark, odd_dir, out_dir)


def test_column_mapping_accepts_column_names(spark, odd_dir):
    column_mapping = CallColumnMapping(
        "typ_desc", "disp_ts", 15, ("latitude", "longitude")
    )
    calls = preparation.call_response_times(spark, odd_dir, roles=column_mapping)
    assert_matches_reference(calls, "call_response_times", odd_dir)


@pytest.mark.parametrize("role", [20, -1, "arrived"])
def test_column_mapping_rejects_unknown_column(spark, odd_dir, role):
    with pytest.raises(ValueError, match="names none of the columns"):
        preparation.call_response_times(
            spark, odd_dir, roles=replace(CITY_COLUMN_MAPPING, arrival=role)
        )


def test_sharding_is_deterministic_and_balanced_within_groups(spark, sample_dir):
    shards = preparation.call_shards(spark, sample_dir)
    assert_same_rows(shards, preparation.call_shards(spark, sample_dir))
    usable = run_reference_sql("call_response_times", sample_dir)
    calls = usable.merge(shards.toPandas(), validate="one_to_one")
    assert len(calls) == len(usable) == shards.count()
    month = calls.incident_date.str.replace(r"/.*/", "/", regex=True)
    for group_key in (
        calls.row_id * 0,
        month,
        calls.typ_desc,
        calls.latitude + calls.longitude,
    ):
        for sizes in pd.crosstab(group_key, calls.shard).to_numpy():
            n = sizes.sum()
            assert abs(sizes - n / 4).max() <= 0.01 * n + 3 * math.sqrt(n)


def test_empty_shards_are_written_and_readable(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", service_calls=[call(1)])
    preparation.call_shards(spark, data_dir, tmp_path / "out")
    path = f"{tmp_path}/out/call_shards"
    sizes = [
        read_shards(spark, path, schemas.USABLE_CALLS, n).count() for n in range(4)
    ]
    assert sorted(sizes) == [0, 0, 0, 1]


def test_single_shard_rerun_overwrites_only_that_shard(spark, odd_dir, tmp_path):
    total = preparation.zoned_calls(spark, odd_dir, tmp_path).count()
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        0 < preparation.zoned_calls(spark, odd_dir, tmp_path, shard=2).count() < total
    )
    changed = mtimes_before.items() ^ get_data_file_mtimes(tmp_path).items()
    assert {path.parent.name for path, _ in changed} == {"shard=2"}
    stored = read_shards(spark, f"{tmp_path}/zoned_calls", schemas.ZONED_CALLS)
    assert_matches_reference(stored.drop("shard"), "zoned_calls", odd_dir)
    with pytest.raises(ValueError, match="no shard 4"):
        preparation.zoned_calls(spark, odd_dir, tmp_path, shard=4)


def test_read_shards_unions_by_name_and_validates_schemas(spark, tmp_path):
    def write_shard(shard, text):
        (tmp_path / f"shard={shard}").mkdir(exist_ok=True)
        (tmp_path / f"shard={shard}" / "part.csv").write_text(text)

    def read_all_shards():
        return read_shards(spark, str(tmp_path), schemas.EVENT_TYPES)

    for shard in range(3):
        write_shard(shard, "typ_desc,event_type_index\nFIRE,7\n")
    with pytest.raises(TableSchemaError, match="no table"):
        read_all_shards()
    for header in ("typ_desc,index", "typ_desc,event_type_index,more"):
        write_shard(3, f"{header}\n")
        with pytest.raises(TableSchemaError, match="columns"):
            read_all_shards()
    write_shard(3, "event_type_index,typ_desc\n7,FIRE\n")
    assert_same_rows(read_all_shards(), [("FIRE", 7, shard) for shard in range(4)])


def write_edge_case_shards(out, copies=1):
    """Write call shards with null IDs and edge-case text, and return the expected rows.

    Empty strings are returned as nulls, matching a CSV round trip.
    """
    # Synthetic event descriptions.
    types = [None, "", ' a,"b"\\\nc ', "FIRE"]
    rows = [
        (n, "1/5/2019", desc, "40.7", None, 4)
        for n in (None, *range(20))
        for desc in types
    ]
    calls = create_small_dataframe(out.spark, rows * copies, schemas.USABLE_CALLS)
    preparation.store_call_shards(out, calls)
    return with_shard(calls).replace("", None)


def read_call_shards(out):
    return read_shards(out.spark, out.path("call_shards"), schemas.USABLE_CALLS)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_loading_shards_with_same_layout_triggers_one_spark_job(
    spark, tmp_path, copies
):
    calls = write_edge_case_shards(out := Output(spark, str(tmp_path)), copies)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    shards = read_call_shards(out)
    assert scheduler.numTotalJobs() - n_jobs == 1
    assert shards.dtypes == calls.dtypes


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_shards_preserve_edge_case_rows_and_use_separate_partitions(
    spark, tmp_path, copies
):
    calls = write_edge_case_shards(out := Output(spark, str(tmp_path)), copies)
    shards = read_call_shards(out)
    assert_same_rows(shards, calls)
    tasks = shards.select(spark_partition_id().alias("task"), "shard").distinct()
    assert tasks.toPandas().task.is_unique


def test_rewritten_shard_can_change_column_order_or_format_but_not_add_columns(
    spark, tmp_path
):
    calls = write_edge_case_shards(out := Output(spark, str(tmp_path)))
    last_shard = calls.where(col("shard") == 3).drop("shard")
    out.write("call_shards/shard=3", last_shard.select(last_shard.columns[::-1]))
    assert_same_rows(read_call_shards(out), calls)
    out.write("call_shards/shard=3", last_shard, PARQUET)
    assert_same_rows(read_call_shards(out), calls)
    out.write("call_shards/shard=3", last_shard.withColumn("more", lit(1)))
    with pytest.raises(TableSchemaError, match="unexpected columns"):
        read_call_shards(out)


def test_read_shards_ignores_extra_directories(spark, tmp_path):
    calls = write_edge_case_shards(out := Output(spark, str(tmp_path)))
    out.write("call_shards/shard=4", calls.drop("shard"))
    assert_same_rows(read_call_shards(out), calls)


def test_pipeline_supports_custom_column_mapping_and_grid(spark, tmp_path):
    # Synthetic exports for another city: different column names and coordinates, and no IDs.
    times = "1/5/2019 1:00:00 PM,1/5/2019 1:04:30 PM"
    exports = {
        "service_calls": [
            "X,Y,Incident Date,Left,There,Kind",
            *[f"12.5,49.9,1/5/2019,{times},FIRE"] * 2,
            f"10.5,48.7,1/5/2019,{times},THEFT",
            f"-73.9,40.7,1/5/2019,{times},FAR",
        ],
        "crashes": [
            "CRASH DATE,LATITUDE,LONGITUDE",
            "1/5/2019,49.6,12.1",
            "1/5/2019,49.4,12.1",
        ],
        "weather_daily": ["DATE,PRCP,TMIN,TMAX", "2019-01-05,0.5,41,47"],
    }
    (data_dir := tmp_path / "data").mkdir()
    for name, lines in exports.items():
        (data_dir / f"{name}.csv").write_text("\n".join(lines))
    options = {
        "roles": CallColumnMapping("Kind", 3, "There", (1, 0), "row_id"),
        "grid": Grid(
            west=10, east=13, south=48, north=50, cell_size=1, cell_height=0.5
        ),
    }
    day = dt.date(2019, 1, 5)
    expected = [*[(day, 8, "FIRE", 44.0, 1)] * 2, (day, 2, "THEFT", 44.0, 0)]
    for job in (preparation.staged_training_frame, preparation.training_frame):
        frame = job(spark, data_dir, tmp_path / "out", **options)
        actual = frame.select(
            "event_date", "zone", "typ_desc", "tavg", "accident_count"
        )
        assert_same_rows(actual, expected)

    with pytest.raises(TableSchemaError, match="typ_desc"):
        preparation.staged_training_frame(spark, data_dir, tmp_path / "refused")
    assert not (tmp_path / "refused").exists()
    with pytest.raises(ValueError, match="no cells"):
        replace(options["grid"], cell_height=0)
