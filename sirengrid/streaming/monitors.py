"""Streaming aggregations of crash counts, hourly response times and model errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, sqrt, var_pop, when

from sirengrid.functions.parsing import SECONDS_PER_HOUR, seconds_to_timestamp
from sirengrid.functions.statistics import weighted_mean
from sirengrid.operators.calls import locate_calls
from sirengrid.operators.crashes import (
    DAY_ZONE_KEYS,
    add_up_counts,
    count_by_day_and_zone,
    filter_valid_crashes,
)
from sirengrid.operators.evaluation import residual, parse_prediction_log
from sirengrid.operators.frame import is_slow
from sirengrid.operators.spans import deduplicate_across_batches
from sirengrid.sources.incremental import KeyedTable, StepLog, month_partition
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import CRASH_COUNTS, MINUTES_COL
from sirengrid.streaming.feeds import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    read_feed,
)

HOURLY_SCHEMA = (
    "zone int, hour_start timestamp_ntz, n_calls bigint, avg_response_time double, "
    "max_response_time int, n_slow bigint, total_minutes bigint"
)
ERROR_SCHEMA = (
    "zone int, n_rows bigint, bias double, mae double, rmse double, baseline_rmse double, "
    "worse_than_mean boolean, mean_actual double, min_actual double, max_actual double"
)

# Flag the model only if its RMSE exceeds the mean baseline's by more than this many minutes.
RMSE_TOLERANCE = 1e-6


def stream_crash_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain counts per day and zone in `live_crash_counts`, deduplicating on `collision_id`."""
    out = open_output(spark, out_dir, data_dir)
    crashes = filter_valid_crashes(read_feed(spark, data_dir, "crashes", pace))
    crashes = crashes.select("collision_id", *DAY_ZONE_KEYS)
    dedup_log = StepLog(
        spark, out.path("counted_collisions"), crashes.schema, "collision_id"
    )
    counts_table = KeyedTable(
        spark,
        out.path("live_crash_counts"),
        CRASH_COUNTS,
        DAY_ZONE_KEYS,
        month_partition("event_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_crashes = deduplicate_across_batches(
            dedup_log, batch_id, batch_df, "collision_id"
        )
        counts_table.merge(batch_id, count_by_day_and_zone(new_crashes), add_up_counts)

    run_foreach_batch(crashes, process_batch, out, "live_crash_counts", pace)
    return counts_table.read()


def stream_zone_hourly_response(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `hourly_response`: call counts, response times and slow responses per zone and hour.

    Late-arriving calls are assigned to their dispatch hour.
    """
    out = open_output(spark, out_dir, data_dir)
    group_keys = ["zone", "hour_start"]
    hourly_table = KeyedTable(
        spark,
        out.path("hourly_response"),
        HOURLY_SCHEMA,
        group_keys,
        month_partition(group_keys[1]),
    )
    calls = locate_calls(read_feed(spark, data_dir, "service_calls", pace)).select(
        "zone",
        seconds_to_timestamp(
            floor(col("dispatch_second") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        lit(1).alias("n_calls"),
        col(MINUTES_COL).alias("max_response_time"),
        is_slow().cast("int").alias("n_slow"),
        col(MINUTES_COL).alias("total_minutes"),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(group_keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_calls", "n_slow", "total_minutes")
            ),
            (F.sum("total_minutes") / F.sum("n_calls")).alias("avg_response_time"),
            F.max("max_response_time").alias("max_response_time"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.merge(batch_id, aggregate_hourly(batch_df), aggregate_hourly)

    run_foreach_batch(calls, process_batch, out, "hourly_response", pace)
    return hourly_table.read().drop("total_minutes")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `zone_errors` and flag zones where the model underperforms the zone-mean baseline.

    Scored calls are deduplicated on `score_id`, so redelivered records are counted once.
    """
    out = open_output(spark, out_dir, data_dir)
    required_columns = ["zone", "prediction", MINUTES_COL]
    predictions = parse_prediction_log(
        read_feed(spark, data_dir, "scored_calls", pace), *required_columns
    )
    predictions = predictions.select("score_id", *required_columns).dropna()
    dedup_log = StepLog(
        spark, out.path("monitored_scores"), predictions.schema, "score_id"
    )
    errors_table = KeyedTable(
        spark, out.path("zone_errors"), ERROR_SCHEMA, ["zone"], lit(0)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_table.merge(
            batch_id,
            _compute_zone_errors(
                deduplicate_across_batches(dedup_log, batch_id, batch_df, "score_id")
            ),
            _merge_error_metrics,
        )

    run_foreach_batch(predictions, process_batch, out, "zone_errors", pace)
    return errors_table.read().drop("mean_actual", "min_actual", "max_actual")


def _compute_zone_errors(predictions: DataFrame) -> DataFrame:
    metrics = predictions.groupBy("zone").agg(
        count("*").alias("n_rows"),
        avg(residual()).alias("bias"),
        avg(F.abs(residual())).alias("mae"),
        avg(residual() * residual()).alias("mse"),
        var_pop(MINUTES_COL).alias("variance"),
        avg(MINUTES_COL).alias("mean_actual"),
        F.min(MINUTES_COL).alias("min_actual"),
        F.max(MINUTES_COL).alias("max_actual"),
    )
    return _add_baseline_comparison(metrics)


def _merge_error_metrics(errors: DataFrame) -> DataFrame:
    """Merge each zone's stored metrics with those of a micro-batch. Expects at most two rows per zone."""
    n = col("n_rows")
    mean_diff = F.max("mean_actual") - F.min("mean_actual")
    variance_between = (
        F.pow(mean_diff, 2) * (F.min(n) / F.sum(n)) * (F.max(n) / F.sum(n))
    )
    metrics = errors.groupBy("zone").agg(
        F.sum(n).alias("n_rows"),
        *(
            weighted_mean(col(name), n).alias(name)
            for name in ("bias", "mae", "mean_actual")
        ),
        weighted_mean(F.pow("rmse", 2), n).alias("mse"),
        (weighted_mean(F.pow("baseline_rmse", 2), n) + variance_between).alias(
            "variance"
        ),
        F.min("min_actual").alias("min_actual"),
        F.max("max_actual").alias("max_actual"),
    )
    return _add_baseline_comparison(metrics)


def _add_baseline_comparison(metrics: DataFrame) -> DataFrame:
    rmse = sqrt("mse")
    baseline_rmse = when(
        col("min_actual") < col("max_actual"), sqrt("variance")
    ).otherwise(0.0)
    return metrics.withColumns(
        {
            "rmse": rmse,
            "baseline_rmse": baseline_rmse,
            "worse_than_mean": rmse - baseline_rmse > RMSE_TOLERANCE,
        }
    )
