"""Data quality checks: input profiling, quarantine of invalid records, and drift detection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import (
    SECONDS_PER_MINUTE,
    all_non_empty,
    quoted,
    read_date,
    read_number,
)
from sirengrid.ml.features import FEATURES
from sirengrid.operators.calls import with_response_time
from sirengrid.operators.crashes import STATUS_KEPT, validate_crashes
from sirengrid.operators.frame import has_weather, is_slow
from sirengrid.operators.ordering import with_running_totals
from sirengrid.operators.profiles import compare_distributions, profile_columns
from sirengrid.operators.weather import find_calendar_issues, with_weather
from sirengrid.operators.zones import with_location, with_float_coordinates
from sirengrid.plans.inputs import (
    load_calls,
    load_frame,
    load_weather,
    load_weather_sources,
)
from sirengrid.runtime import materialize, observe_metrics
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import PARQUET, read_export

PROFILED_EXPORTS = ("service_calls", "crashes", "weather_daily")
EVENT_DATE_COLUMNS = {"service_calls": "incident_date", "crashes": "crash_date"}


def call_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every call excluded from the model, with the first validation check it fails.

    Writes the raw rows to `call_quarantine` and reports counts that reconcile with the export.
    """
    export = read_export(spark, data_dir, "service_calls")
    calls = with_location(with_response_time(export), "incident_date")
    calls = with_weather(calls, load_weather(spark, data_dir))
    required_cols = (
        "incident_date",
        "typ_desc",
        "disp_ts",
        "arrivd_ts",
        "latitude",
        "longitude",
    )
    reject_rules = {
        "missing_field": ~all_non_empty(*required_cols),
        "bad_time": col("response_seconds").isNull(),
        "not_positive": col("response_seconds") < SECONDS_PER_MINUTE,
        "bad_point": col("lat").isNull() | col("lon").isNull(),
        "off_grid": col("zone").isNull(),
        "bad_date": col("event_date").isNull(),
        "over_cap": is_slow(),
        "no_weather": ~has_weather(),
    }
    first_failure = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    reason = col("reason")
    validated, observation = observe_metrics(
        calls.select(*export.columns, first_failure.alias("reason")),
        rows=count("*"),
        kept=count_if(reason.isNull()),
        **{name: count_if(reason == name) for name in reject_rules},
    )
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    rejected = out.store("call_quarantine", validated.filter(reason.isNotNull()))
    out.report("call_quarantine", **observation.get)
    return rejected.select("row_id", "event_id", "reason")


def crash_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the crash reports.

    Writes valid points to `crash_points`, sorted by date, and rejected reports to `crash_quarantine`
    with their raw columns and status. Raw columns are shuffled only for the rejected reports.
    """
    export = read_export(spark, data_dir, "crashes")
    is_valid = col("status") == STATUS_KEPT
    raw = struct(*map(quoted, export.columns))
    validated = with_float_coordinates(
        validate_crashes(export).withColumn("raw", when(~is_valid, raw))
    )
    point = when(is_valid, struct("event_date", "latitude", "longitude", "zone")).alias(
        "point"
    )
    by_report = validated.groupBy("collision_id", "status", point, "raw")
    reports = materialize(by_report.agg(count("*").alias("n_copies")))
    status_cols = ["collision_id", "n_copies", "status"]
    points = reports.filter(is_valid).select(*status_cols, "point.*")
    tables = {
        "crash_points": points.orderBy("event_date", "collision_id"),
        "crash_quarantine": reports.filter(~is_valid).select(
            "raw.*", "n_copies", "status"
        ),
    }
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    valid, rejected = out.store_all(tables).values()
    return valid.unionByName(rejected.select(status_cols), allowMissingColumns=True)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the main exports: row, missing and distinct counts, and max length."""
    profiles = (
        profile_columns(read_export(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_EXPORTS
    )
    return reduce(DataFrame.unionByName, profiles)


def weather_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with issues in either weather source and the number of calls affected.

    `joined_rows` is the row count that a naive left join on the date would give for that day's calls.
    """
    issues = find_calendar_issues(
        reduce(DataFrame.unionByName, load_weather_sources(spark, data_dir))
    )
    daily_calls = (
        load_calls(spark, data_dir)
        .groupBy("event_date")
        .agg(count("*").alias("n_calls"))
    )
    audit = issues.join(daily_calls, "event_date", "left").fillna({"n_calls": 0})
    joined_rows = col("n_calls") * greatest("n_lines", lit(1))
    return audit.select(*issues.columns, "n_calls", joined_rows.alias("joined_rows"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event-to-delivery lag, in days, for calls and crash reports.

    `cumulative_share` is the completeness of a day's data at that lag. It indicates when the day is
    ready for training and how long a refresh's lookback window must be.
    """

    def compute_delivery_lags(table_name: str) -> DataFrame:
        deliveries = read_export(spark, data_dir, table_name).groupBy(
            col(EVENT_DATE_COLUMNS[table_name]).alias("date"),
            to_date("received_at").alias("delivered_on"),
        )
        days_late = datediff("delivered_on", read_date("date")).alias("days_late")
        return deliveries.count().select(
            lit(table_name).alias("table_name"), days_late, "count"
        )

    lags = reduce(DataFrame.unionByName, map(compute_delivery_lags, EVENT_DATE_COLUMNS))
    counts = lags.groupBy("table_name", "days_late").agg(F.sum("count").alias("n_rows"))
    totals = with_running_totals(
        materialize(counts).dropna(), ["n_rows"], ["days_late"], ["table_name"]
    )
    share = col("running_n_rows") / col("total_n_rows")
    return totals.select(*counts.columns, share.alias("cumulative_share"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift relative to the calls scored by the last model.

    `max_gap` is the exact two-sample Kolmogorov-Smirnov statistic: 0 for equal distributions,
    1 for ones that do not overlap.
    """
    columns = [*FEATURES, MINUTES_COL]
    scored_calls = read_export(spark, data_dir, "scored_calls")
    baseline = with_columns_once(
        scored_calls, **{name: read_number(name) for name in columns}
    )
    return compare_distributions(baseline, load_frame(spark, data_dir), columns)
