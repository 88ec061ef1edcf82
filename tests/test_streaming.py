"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import datetime as dt
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from sirengrid.jobs import JOBS
from sirengrid.sources.output import Output
from sirengrid.sources.tables import TableSchemaError, read_export
from sirengrid.streaming.feeds import TriggerConfig
from tests.odd_exports import BASE_TIMESTAMPS, call, crash
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_data_file_mtimes,
    write_feed_file,
    write_exports,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)

# Maps each job to its input feeds and the table whose update is interrupted.
STREAMS = {
    "stream_crash_counts": (["crashes"], "live_crash_counts"),
    "stream_training_frame": (["service_calls"], None),
    "stream_call_upsert": (["service_calls"], "current_events"),
    "stream_zone_hourly_response": (["service_calls"], "hourly_response"),
    "stream_zone_bursts": (["service_calls"], "call_chains"),
    "stream_crash_call_match": (["service_calls", "crashes"], "crash_matches"),
    "stream_error_monitor": (["scored_calls"], "zone_errors"),
}


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a failure between batch write and commit."""
    max(out_dir.glob("checkpoints/*/commits/[0-9]*")).unlink()
    max(out_dir.glob("checkpoints/*/commits/.[0-9]*.crc")).unlink()


def test_supports_csv_feed(spark, odd_dir, tmp_path):
    calls = read_export(spark, odd_dir, "service_calls").repartition(2)
    Output(spark, str(tmp_path)).write("service_calls.csv", calls)
    events = JOBS["stream_call_upsert"](spark, tmp_path, pace=ONE_FILE_PER_TRIGGER)
    assert_matches_reference(events, "stream_call_upsert", odd_dir)


def test_feed_with_missing_column_raises_schema_error(spark, odd_dir, tmp_path):
    crashes = read_export(spark, odd_dir, "crashes").withColumnRenamed(
        "crash_date", "day"
    )
    crashes.write.parquet(f"{tmp_path}/crashes.parquet")
    with pytest.raises(TableSchemaError, match="crash_date"):
        JOBS["stream_crash_counts"](spark, tmp_path)


def test_late_call_merges_bursts_across_month_boundary(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", feeds=["service_calls"])
    out_dir = tmp_path / "out"
    start = dt.datetime(2019, 1, 31, 23, 20)

    def to_ts(minute):
        return start + dt.timedelta(minutes=minute)

    def process_batch(*minutes):
        write_feed_file(
            data_dir,
            "service_calls",
            [call(minute, to_ts(minute)) for minute in minutes],
        )
        bursts = JOBS["stream_zone_bursts"](spark, data_dir, out_dir)
        return bursts.select("first_dispatch", "last_dispatch", "n_events")

    assert_same_rows(
        process_batch(0, 15, 30, 60, 61, 62),
        [(to_ts(0), to_ts(30), 3), (to_ts(60), to_ts(62), 3)],
    )
    assert_same_rows(process_batch(45), [(to_ts(0), to_ts(62), 7)])
    assert_same_rows(process_batch(), [(to_ts(0), to_ts(62), 7)])


def test_events_are_deduplicated_when_bursts_merge_or_extend(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", feeds=["service_calls"])
    batches = [
        {0: 1, 5: 2, 10: 3, 15: 3, 40: 1, 41: 4, 70: 4, 71: 5, 500: 6},
        {25: 2, 55: 6},
        {80: 5, 81: 7, 505: 1, 510: 6, 515: 7},
    ]
    for event_ids in batches:
        timestamps = {
            minute: BASE_TIMESTAMPS[0] + dt.timedelta(minutes=minute)
            for minute in event_ids
        }
        write_feed_file(
            data_dir,
            "service_calls",
            [call(n, timestamps[n], event_id=event_ids[n]) for n in event_ids],
        )
        bursts = JOBS["stream_zone_bursts"](spark, data_dir, tmp_path / "out")
        assert_matches_reference(bursts, "stream_zone_bursts", data_dir)
    assert_same_rows(bursts.select("n_calls", "n_events"), [(12, 7), (4, 3)])


def test_crashes_match_calls_regardless_of_arrival_order(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", feeds=["service_calls", "crashes"])
    midnight = dt.datetime(2019, 6, 1)
    half_hour = dt.timedelta(minutes=30)

    def process_batch(feed, *rows):
        write_feed_file(data_dir, feed, rows)
        matches = JOBS["stream_crash_call_match"](spark, data_dir, tmp_path / "out")
        return matches.select("row_id", "n_crashes", "collision_id")

    assert_same_rows(process_batch("crashes", crash(1, midnight + half_hour)), [])
    calls = call(1, midnight), call(2, midnight - dt.timedelta(seconds=1))
    assert_same_rows(process_batch("service_calls", *calls), [(1, 1, 1), (2, 0, None)])
    earlier_crash = crash(9, midnight - half_hour)
    assert_same_rows(process_batch("crashes", earlier_crash), [(1, 2, 9), (2, 1, 9)])


def test_single_row_upsert_writes_one_row_without_rewriting_existing_files(
    spark, tmp_path
):
    data_dir = write_exports(tmp_path / "data", feeds=["service_calls"])
    out_dir = tmp_path / "out"
    write_feed_file(data_dir, "service_calls", map(call, range(5000)))
    JOBS["stream_call_upsert"](spark, data_dir, out_dir)
    mtimes_before = get_data_file_mtimes(out_dir)
    write_feed_file(data_dir, "service_calls", [call(5000, event_id=7)])
    events = JOBS["stream_call_upsert"](spark, data_dir, out_dir)
    ((new_file, _),) = mtimes_before.items() ^ get_data_file_mtimes(out_dir).items()
    assert (pq.read_metadata(new_file).num_rows, events.count()) == (1, 5000)
    assert_same_rows(
        events.filter("event_id = 7").select("row_id", "n_versions"), [(5000, 2)]
    )


def test_running_query_processes_new_files(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", feeds=["crashes"])
    out_dir = tmp_path / "out"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_crash_counts"],
            spark,
            data_dir,
            out_dir,
            TriggerConfig(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_id, collision_id in enumerate((1, 2, 1)):
                write_feed_file(data_dir, "crashes", [crash(collision_id)])
                while query.isActive and not list(
                    out_dir.glob(f"checkpoints/*/commits/{batch_id}")
                ):
                    time.sleep(0.1)
        finally:
            query.stop()
    assert_same_rows(future.result().select("accident_count"), [(2,)])
