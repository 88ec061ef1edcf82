"""Test incremental tables under replayed, out-of-order and interrupted updates."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sirengrid.operators.spans import compute_covering_ranges, filter_to_batch_ranges
from sirengrid.plans import frame_upkeep, revisions
from sirengrid.plans.inputs import load_weather
from sirengrid.runtime import create_small_dataframe
from sirengrid.sources import incremental
from sirengrid.sources.incremental import KeyedTable, StepLog, VersionedTable
from sirengrid.sources.output import Output
from sirengrid.sources.schemas import TRAINING_FRAME
from sirengrid.sources.tables import read_export
from tests.odd_exports import call, crash
from tests.support import (
    SimulatedFailure,
    assert_matches_reference,
    assert_same_rows,
    get_data_file_mtimes,
    write_feed_file,
    get_physical_plan,
    read_report,
    stop_before_note,
    write_exports,
)

PAIRS_SCHEMA = "k int, n bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, PAIRS_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["k"], col("k") % 3)
    assert table.read().isEmpty()
    table.upsert(0, pairs((0, 1), (1, 1), (2, 1), (3, 1)))
    return table


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n")).where("n != 0")


def load_frame_sources(spark, data_dir):
    exports = (
        read_export(spark, data_dir, name) for name in ("service_calls", "crashes")
    )
    return *exports, load_weather(spark, data_dir)


def test_upsert_rewrites_only_affected_partitions(table, pairs, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path / "rows" / "part=2")
    table.upsert(1, pairs((0, 5), (6, 7)), removed=pairs((1, 0)).select("k"))
    assert_same_rows(table.read(), [(0, 5), (2, 1), (3, 1), (6, 7)])
    assert get_data_file_mtimes(tmp_path / "rows" / "part=2") == mtimes_before
    assert not get_data_file_mtimes(tmp_path / "staged")


def test_merge_is_idempotent_and_rejects_out_of_order_steps(table, pairs):
    for _ in range(2):
        table.merge(1, pairs((0, 10), (1, -1)), add_up)
    assert_same_rows(table.read(), [(0, 11), (2, 1), (3, 1)])
    with pytest.raises(RuntimeError, match="before step 2"):
        table.merge(3, pairs(), add_up)


def test_recovers_partition_corrupted_by_failed_merge(
    table, pairs, tmp_path, monkeypatch
):
    def corrupt_partition_and_fail(*_):
        for path in get_data_file_mtimes(tmp_path / "rows" / "part=0"):
            path.write_bytes(b"")
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(incremental, "replace_partitions", corrupt_partition_and_fail)
        table.merge(1, pairs((0, 10)), add_up)
    assert table.next_step() == 2
    assert_same_rows(table.read(), [(0, 11), (1, 1), (2, 1), (3, 1)])


def test_log_ignores_uncommitted_steps_and_preserves_committed_steps(
    spark, pairs, tmp_path
):
    log = StepLog(spark, str(tmp_path), PAIRS_SCHEMA, "k")
    log.append(0, pairs((0, 0)))
    with stop_before_note("done/1"):
        log.append(1, pairs((1, 1)))
    assert_same_rows(log.read(), [(0, 0)])
    log.append(1, pairs((1, 2)))
    log.append(1, pairs((1, 3)))
    assert_same_rows(log.read(), [(0, 0), (1, 2)])


def test_log_compacts_files_and_pushes_down_range_filters(spark, pairs, tmp_path):
    log = StepLog(spark, str(tmp_path), PAIRS_SCHEMA, "k")
    for step in range(66):
        log.append(
            step, pairs(*((1000 * step + n, step) for n in range(3))).coalesce(1)
        )
    assert (log.n_steps(), log.read().count(), log.read(before=40).count()) == (
        66,
        198,
        120,
    )
    assert (
        len(log.read().inputFiles()) == 3 and len(get_data_file_mtimes(tmp_path)) == 15
    )
    assert_same_rows(log.read_step(9), [(9000, 9), (9001, 9), (9002, 9)])

    filtered_df = filter_to_batch_ranges(
        log.read(), pairs((2001, 0), (65_000, 0), (65_001, 0)), "k"
    )
    assert_same_rows(filtered_df, [(2001, 2), (65_000, 65), (65_001, 65)])
    assert (
        "Or(And(GreaterThanOrEqual(k,2001),LessThanOrEqual(k,2001))"
        in get_physical_plan(filtered_df)
    )


def test_ranges_cover_all_values_and_exclude_widest_gaps(spark):
    values = [-(2**63), 2**63 - 1, None, *(n**9 for n in range(120))]
    ranges = compute_covering_ranges(
        create_small_dataframe(spark, zip(values), "id bigint"), "id"
    )
    assert len(ranges) == 32 and ranges[0] == (-(2**63), -(2**63))
    assert all(
        any(low <= value <= high for low, high in ranges)
        for value in filter(None, values)
    )


def test_versions_are_merged_on_read_and_on_compaction(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, "k", add_up)
    for step in range(10):
        if step == 7:
            with stop_before_note("done/7"):
                table.append(step, pairs((0, 100)))
        table.append(step, pairs((0, 1), (1 + step % 2, step)))
    assert_same_rows(table.current(), [(0, 10), (1, 20), (2, 25)])
    assert table.read().count() == 3 + 2 + 2


def test_refresh_handles_tied_timestamps_and_lagging_feed(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", feeds=["service_calls", "crashes"])
    early_ts = dt.datetime(2020, 8, 1)
    late_ts = dt.datetime(2020, 9, 1)

    def append_and_refresh(call_ids, crash_ids):
        write_feed_file(
            data_dir, "service_calls", [call(n, received_at=late_ts) for n in call_ids]
        )
        write_feed_file(
            data_dir, "crashes", [crash(n, received_at=early_ts) for n in crash_ids]
        )
        changes_df = frame_upkeep.frame_late_refresh(spark, data_dir, tmp_path / "out")
        return changes_df.select(
            "row_id", "change_kind", "old_accident_count", "accident_count"
        )

    assert_same_rows(append_and_refresh([1], []), [(1, "inserted", None, 0)])
    assert_same_rows(append_and_refresh([], [7]), [(1, "updated", 0, 1)])
    assert_same_rows(
        append_and_refresh([2], [7, 8]),
        [(1, "updated", 1, 3), (2, "inserted", None, 3)],
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out/frame/rows").select(
        TRAINING_FRAME.names
    )
    assert_matches_reference(stored_df, "training_frame", data_dir)


def test_weather_merge_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = revisions.weather_source_merge(spark, odd_dir, tmp_path)
    assert_matches_reference(merged_df, "weather_source_merge", odd_dir)


def test_upsert_handles_out_of_order_revisions_replays_and_failure(
    spark, odd_dir, odd_rows, tmp_path
):
    crashes = odd_rows["crashes"]
    crash_revisions = odd_rows["crash_revisions"]
    shuffled = random.Random(2).sample(crash_revisions, len(crash_revisions))
    first_dir, second_dir = (
        write_exports(
            tmp_path / f"in{n}", crashes=crashes, crash_revisions=shuffled[n::2]
        )
        for n in range(2)
    )
    out_dir = tmp_path / "out"
    with stop_before_note("revised_counts/done/1"):
        revisions.crash_counts_upsert(spark, first_dir, out_dir)
    counts_df = revisions.crash_counts_upsert(spark, second_dir, out_dir)
    assert_matches_reference(counts_df, "crash_counts_upsert", odd_dir)

    mtimes_before = get_data_file_mtimes(
        out_dir / "crashes" / "rows"
    ), get_data_file_mtimes(out_dir / "revised_counts" / "rows")
    counts_df = revisions.crash_counts_upsert(spark, odd_dir, out_dir)
    assert_matches_reference(counts_df, "crash_counts_upsert", odd_dir)
    assert mtimes_before == (
        get_data_file_mtimes(out_dir / "crashes/rows"),
        get_data_file_mtimes(out_dir / "revised_counts/rows"),
    )

    store = revisions.CrashStore(Output(spark, str(out_dir)))
    assert_same_rows(
        store.counts.read(), counts_df.where("accident_count > 0").drop("old_count")
    )
    valid_kinds = ("upsert", "delete")
    invalid_ids = {
        (row["revision_id"],)
        for row in shuffled
        if row["change_kind"] not in valid_kinds
    }
    assert_same_rows(store.quarantine.read().select("revision_id"), invalid_ids)


@pytest.mark.parametrize("stop", ["frame_changes/done/0", "frame/done/1"])
def test_interrupted_refresh_recovers_full_training_frame(
    spark, odd_dir, tmp_path, stop
):
    with stop_before_note(stop):
        frame_upkeep.frame_late_refresh(spark, odd_dir, tmp_path)
    frame_upkeep.frame_late_refresh(spark, odd_dir, tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    changes_df = frame_upkeep.frame_late_refresh(spark, odd_dir, tmp_path)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_matches_reference(changes_df, "frame_late_refresh", odd_dir)
    stored_df = spark.read.parquet(f"{tmp_path}/frame/rows").select(
        TRAINING_FRAME.names
    )
    assert_matches_reference(stored_df, "training_frame", odd_dir)
    assert read_report(tmp_path, "frame_refresh")["applied_until"].startswith(
        "2021-01-05"
    )


def test_backfill_reprocesses_only_uncommitted_months(spark, odd_dir, tmp_path):
    output = Output(spark, str(tmp_path))
    backfill = frame_upkeep.MonthlyBackfill(output, *load_frame_sources(spark, odd_dir))
    with stop_before_note("finished/2019-12-01"):
        backfill.run()
    committed_partition = tmp_path / "monthly_frame" / "month_start=2019-11-01"
    mtimes_before = get_data_file_mtimes(committed_partition)
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "monthly_frame/month_start=2019-12-01/part-cut.parquet").write_bytes(
        b"PAR1"
    )
    summary_df = frame_upkeep.frame_backfill_resume(spark, odd_dir, tmp_path)
    assert_matches_reference(summary_df, "frame_backfill_resume", odd_dir)
    assert_matches_reference(
        backfill.read().select(TRAINING_FRAME.names), "training_frame", odd_dir
    )
    assert mtimes_before and get_data_file_mtimes(committed_partition) == mtimes_before

    pd.read_parquet(committed_partition).head(1).to_parquet(
        committed_partition / "part-doubled.parquet"
    )
    with pytest.raises(RuntimeError, match=str(dt.date(2019, 11, 1))):
        backfill.reconcile()
