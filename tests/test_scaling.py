"""Scalability tests: column pruning, broadcast limits, skew joins and reliable checkpoints."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when, xxhash64

from sirengrid.jobs import JOBS
from sirengrid.operators.joins import lookup
from sirengrid.plans.inputs import load_calls, load_frame
from sirengrid.runtime import (
    BROADCAST_LIMIT,
    CHECKPOINT_SETTING,
    materialize,
    get_shared_dir,
)
from tests.odd_exports import call
from tests.support import assert_same_rows, get_physical_plan, settings, write_exports


def test_report_scans_only_required_call_columns(spark, small_dir):
    plan = get_physical_plan(JOBS["zone_year_change"](spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = (
        "incident_date typ_desc disp_ts arrivd_ts latitude longitude".split()
    )
    assert read_schema == ",".join(f"{name}:string" for name in expected_columns)


def test_filters_do_not_duplicate_parsing_expressions(spark, small_dir):
    calls = load_calls(spark, small_dir).filter(
        "zone > 5 AND lat > 0 AND day_of_year < 9"
    )
    plan = get_physical_plan(calls.select("row_id", "zone"))
    assert plan.count("try_cast(latitude") == plan.count("RLIKE(incident_date") == 1


def test_training_frame_does_not_shuffle_calls(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(load_frame(spark, small_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffle_inputs and not any("row_id" in columns for columns in shuffle_inputs)


def test_lookup_above_broadcast_limit_uses_skew_join(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    skew_join_conf = {
        BROADCAST_LIMIT.setting: 1000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, lookup_df, ["key"])
        actual = joined_df.toArrow()
    assert actual.num_rows == 90_000 and actual["value"] == actual["key"]
    assert "skew=true" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)


def test_finds_frequent_locations_in_high_cardinality_data(spark, tmp_path):
    latitudes = ["40.6"] * 101 + ["40.61"] * 100 + [f"40.7{n:04}" for n in range(799)]
    calls = [call(n, latitude=latitude) for n, latitude in enumerate(latitudes)]
    data_dir = write_exports(tmp_path, service_calls=calls)
    actual = JOBS["approx_frequent_locations"](spark, data_dir, one_in=10)
    assert_same_rows(
        actual.select("latitude", "approx_calls", "total_calls"), [("40.6", 101, 1000)]
    )


def test_checkpoints_are_written_to_session_configured_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and not list(
        tmp_path.glob("*/rdd-*")
    )
    assert df.count() == 10


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
