"""Incremental matching of the vehicle accident call stream against the crash report stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    sequence,
    size,
    struct,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import (
    SECONDS_PER_HOUR,
    seconds_to_timestamp,
    date_to_seconds,
    read_clock,
)
from sirengrid.operators.calls import is_vehicle_accident, locate_calls
from sirengrid.operators.joins import lookup
from sirengrid.operators.spans import deduplicate_across_batches, filter_to_batch_ranges
from sirengrid.operators.zones import with_location
from sirengrid.runtime import materialize
from sirengrid.sources.incremental import StepLog
from sirengrid.sources.output import open_output
from sirengrid.streaming.feeds import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    read_feed,
)

TOLERANCE_SECONDS = 1800

EVENT_COLUMNS = ["id", "zone", "second"]
EVENT_SCHEMA = "id bigint, zone int, second bigint"
MATCH_SCHEMA = f"{EVENT_SCHEMA}, is_first boolean, n_crashes bigint, crash_second bigint, collision_id bigint"
BYTES_PER_MINUTE_ENTRY = 40


def stream_crash_call_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count the crashes in each vehicle accident call's zone within 30 minutes of its dispatch.

    `collision_id` identifies the earliest match. Either side may arrive arbitrarily late: each
    micro-batch joins its calls to all crashes so far, and its new crashes to calls from earlier
    batches. Results are appended to `crash_matches`, so stored matches are never updated.
    """
    out = open_output(spark, out_dir, data_dir)
    crash_log = StepLog(spark, out.path("timed_crashes"), EVENT_SCHEMA, "second")
    match_log = StepLog(spark, out.path("crash_matches"), MATCH_SCHEMA, "second")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_calls = batch_df.filter("is_call").select(EVENT_COLUMNS)
        new_crashes = deduplicate_across_batches(
            crash_log, batch_id, batch_df.filter("not is_call"), "id"
        )
        candidates = filter_to_batch_ranges(
            crash_log.read(before=batch_id + 1), new_calls, "second", TOLERANCE_SECONDS
        )
        matches = match_crashes(new_calls, candidates).withColumn("is_first", lit(True))
        if batch_id > 0:
            prior_calls = (
                match_log.read(before=batch_id).filter("is_first").select(EVENT_COLUMNS)
            )
            prior_calls = filter_to_batch_ranges(
                prior_calls, new_crashes, "second", TOLERANCE_SECONDS
            )
            late_matches = match_crashes(prior_calls, new_crashes).filter(
                col("n_crashes") > 0
            )
            matches = matches.unionByName(
                late_matches.withColumn("is_first", lit(False))
            )
        match_log.append(batch_id, matches)

    run_foreach_batch(
        _read_calls_and_crashes(spark, data_dir, pace),
        process_batch,
        out,
        "crash_matches",
        pace,
    )
    matches_by_call = match_log.read().groupBy(
        col("id").alias("row_id"),
        "zone",
        seconds_to_timestamp("second").alias("dispatched_at"),
    )
    matched_crash = when(col("n_crashes") > 0, struct("crash_second", "collision_id"))
    return matches_by_call.agg(
        F.sum("n_crashes").alias("n_crashes"),
        F.min(matched_crash)["collision_id"].alias("collision_id"),
    )


def _read_calls_and_crashes(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    calls = locate_calls(read_feed(spark, data_dir, "service_calls", pace))
    calls = calls.filter(is_vehicle_accident())
    reports = with_location(read_feed(spark, data_dir, "crashes", pace), "crash_date")
    reports = with_columns_once(
        reports, second=date_to_seconds(col("event_date")) + read_clock("crash_time")
    )
    calls = calls.select("row_id", "zone", "dispatch_second", lit(True))
    crashes = reports.select("collision_id", "zone", "second", lit(False))
    return calls.toDF(*EVENT_COLUMNS, "is_call").unionByName(
        crashes.toDF(*EVENT_COLUMNS, "is_call").dropna()
    )


def match_crashes(calls: DataFrame, crashes: DataFrame) -> DataFrame:
    """Add `n_crashes` and the earliest match to each call, avoiding a many-to-many join.

    Crash times have minute precision, so the candidates for one zone and hour can be pre-aggregated
    into an array of at most 120 per-minute counts. Each call joins to a single such array.
    """
    second = col("second")
    minute_counts = crashes.groupBy("zone", second).agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    first_hour, last_hour = (
        floor((second + offset) / SECONDS_PER_HOUR)
        for offset in (-TOLERANCE_SECONDS, TOLERANCE_SECONDS)
    )
    hourly_buckets = (
        minute_counts.withColumn("hour", explode(sequence(first_hour, last_hour)))
        .groupBy("zone", "hour")
        .agg(collect_list(struct("second", "id", "n")).alias("minutes"))
    )
    joined = lookup(
        calls.withColumn("hour", floor(second / SECONDS_PER_HOUR)),
        hourly_buckets,
        ["zone", "hour"],
        extra_bytes=size("minutes") * BYTES_PER_MINUTE_ENTRY,
    )
    hits = F.filter(
        "minutes", lambda minute: F.abs(minute["second"] - second) <= TOLERANCE_SECONDS
    )
    zero = lit(0).cast("bigint")
    n_crashes = aggregate("hits", zero, lambda acc, hit: acc + hit["n"])
    return joined.withColumn("hits", hits).select(
        *calls.columns,
        coalesce(n_crashes, zero).alias("n_crashes"),
        array_min("hits")["second"].alias("crash_second"),
        array_min("hits")["id"].alias("collision_id"),
    )
