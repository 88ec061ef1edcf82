"""The distribution of measured response times: by class, ZIP code, zone, hour and stage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    least,
    lit,
    pmod,
    product,
    try_divide,
    weekday,
    when,
)

from sirengrid.functions.parsing import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    read_integer,
    read_text,
    read_zip_code,
)
from sirengrid.functions.statistics import weighted_mean
from sirengrid.operators.calls import (
    ZIP_COLUMN_MAPPING,
    filter_answered_calls,
    select_mapped_columns,
)
from sirengrid.operators.frame import (
    SLOW_MINUTES,
    has_weather,
    is_slow,
    with_event_class,
)
from sirengrid.operators.ordering import histogram, quantile
from sirengrid.plans.inputs import (
    CALL_TIME_COLUMNS,
    load_calls,
    load_frame,
    load_rows_with_times,
)
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import read_export


def _mean_minutes() -> Column:
    """Return the mean response time from a histogram of minutes."""
    return weighted_mean(col(MINUTES_COL), col("n"))


def event_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the training frame for each event class."""
    # The cap leaves few distinct minute values, so conditional counts give the exact median without a sort.
    below_median_flags = (
        (count_if(col(MINUTES_COL) <= minutes) * 2 < count("*")).cast("int")
        for minutes in range(1, SLOW_MINUTES)
    )
    by_class = load_frame(spark, data_dir).groupBy("event_type_value")
    return by_class.agg(
        count("*").alias("n_rows"),
        count_distinct("typ_desc").alias("n_types"),
        count_distinct("zone").alias("n_zones"),
        avg(MINUTES_COL).alias("avg_response_time"),
        sum(below_median_flags, lit(1)).alias("median_response_time"),
        avg("accident_count").alias("avg_accident_count"),
        avg("tavg").alias("avg_tavg"),
        avg("prcp").alias("avg_prcp"),
        count_if(~has_weather()).alias("n_without_weather"),
    )


def zip_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response times by ZIP code and join the share of residents on public assistance.

    Intended for the agency that records no coordinates. Invalid codes are grouped as 'unknown'.
    """
    calls = select_mapped_columns(
        read_export(spark, data_dir, "zip_calls"),
        item_id=ZIP_COLUMN_MAPPING.call_id,
        disp_ts=ZIP_COLUMN_MAPPING.dispatch,
        arrivd_ts=ZIP_COLUMN_MAPPING.arrival,
        zip_code=ZIP_COLUMN_MAPPING.location[0],
    )
    zip_code = coalesce(read_zip_code("zip_code"), lit("unknown")).alias("zip_code")
    calls = (
        filter_answered_calls(calls, [])
        .select("item_id", zip_code, MINUTES_COL)
        .distinct()
    )
    by_zip_code = histogram(calls, MINUTES_COL, ["zip_code"]).groupBy("zip_code")
    response_stats = by_zip_code.agg(
        F.sum("n").alias("n_calls"),
        _mean_minutes().alias("avg_response_time"),
        quantile(MINUTES_COL, 50).alias("median_response_time"),
    )
    share = try_divide(
        read_integer("count_receives_public_assistance"), read_integer("count_surveyed")
    )
    profiles = (
        read_export(spark, data_dir, "zip_profiles")
        .filter(read_zip_code("jurisdiction_name").isNotNull())
        .select(
            col("jurisdiction_name").alias("zip_code"), share.alias("assistance_share")
        )
    )
    return response_stats.join(profiles, "zip_code", "left")


def response_cap_impact(
    spark: SparkSession, data_dir: str, cap: int = SLOW_MINUTES
) -> DataFrame:
    """Count the slow calls that the training cap excludes per zone, and show its effect on the mean."""
    n, is_over_cap = col("n"), is_slow(cap)
    n_slow = F.sum(when(is_over_cap, n).otherwise(0))
    by_zone = histogram(load_calls(spark, data_dir), MINUTES_COL, ["zone"]).groupBy(
        "zone"
    )
    return by_zone.agg(
        F.sum(n).alias("n_calls"),
        n_slow.alias("n_slow"),
        (n_slow / F.sum(n)).alias("slow_share"),
        _mean_minutes().alias("avg_uncapped"),
        weighted_mean(col(MINUTES_COL), when(~is_over_cap, n)).alias("avg_capped"),
        quantile(MINUTES_COL, 90).alias("p90_response_time"),
        F.max(MINUTES_COL).alias("max_response_time"),
    )


def hour_of_week_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume and response time by event class, weekday (1 is Monday) and dispatch hour."""
    epoch_seconds = col("dispatch_second")
    dispatch_date = date_from_unix_date(
        floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
    )
    time_bucket_cols = {
        "day_of_week": weekday(dispatch_date) + 1,
        "hour_of_day": (
            pmod(epoch_seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
        ).cast("int"),
    }
    calls = with_event_class(load_calls(spark, data_dir)).withColumns(time_bucket_cols)
    keys = ["event_type_value", *time_bucket_cols]
    class_total = F.sum(F.sum("n")).over(Window.partitionBy("event_type_value"))
    by_time_bucket = histogram(calls, MINUTES_COL, keys).groupBy(keys)
    return by_time_bucket.agg(
        F.sum("n").alias("n_calls"),
        (F.sum("n") / class_total).alias("share_of_class"),
        _mean_minutes().alias("avg_response_time"),
        quantile(MINUTES_COL, 90).alias("p90_response_time"),
    )


def call_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration of each call stage: 'waiting' for dispatch, 'travel' and 'on_scene'.

    Response time covers only travel, although the caller also waits for dispatch. Returns one row
    per event class, urgency and stage. A stage is included for every dispatch row whose start and
    end timestamps are present and in order, even if no unit arrived. Durations over a day usually
    mean an unclosed record or a mistyped date, so they are counted in `n_over_a_day` and capped at
    one day in the mean.
    """
    entry, dispatch, arrival, close = map(col, CALL_TIME_COLUMNS)
    stages = with_event_class(load_rows_with_times(spark, data_dir)).select(
        "event_type_value",
        coalesce(read_text("urgency"), lit("unknown")).alias("urgency"),
        (dispatch - entry).alias("waiting"),
        (arrival - dispatch).alias("travel"),
        (close - arrival).alias("on_scene"),
    )
    keys = ["event_type_value", "urgency", "stage"]
    seconds = col("seconds")
    n = col("n")
    durations = stages.unpivot(keys[:2], None, "stage", "seconds").filter(seconds >= 0)
    by_stage = histogram(durations, "seconds", keys).groupBy(keys)
    return by_stage.agg(
        F.sum(n).alias("n_calls"),
        F.sum(when(seconds > SECONDS_PER_DAY, n).otherwise(0)).alias("n_over_a_day"),
        weighted_mean(least(seconds, lit(SECONDS_PER_DAY)), n).alias("avg_seconds"),
        quantile("seconds", 50).alias("median_seconds"),
        quantile("seconds", 90).alias("p90_seconds"),
    )


def arrival_curve(
    spark: SparkSession, data_dir: str, horizon: int = 24 * 60
) -> DataFrame:
    """Estimate the share of calls reached by each minute after dispatch, accounting for censoring.

    A call closed without an arrival has no response time, but shows that no unit had arrived by
    then. Excluding such calls, as `share_of_answered` does, gives an optimistic bias.
    `share_reached` is the Kaplan-Meier estimate, which right-censors them at the closing minute.

    Returns one row per event class and whole minute in which a wait ended; later minutes are capped
    at `horizon`. Includes every dispatch row whose start and end timestamps are present and in order.
    """
    _, dispatch, arrival, close = map(col, CALL_TIME_COLUMNS)
    seconds = coalesce(arrival, close) - dispatch
    minute = least(floor(seconds / 60), lit(horizon)).cast("int").alias("minute")
    dispatches = with_event_class(load_rows_with_times(spark, data_dir)).filter(
        seconds >= 0
    )
    outcome_counts = dispatches.groupBy("event_type_value", minute).agg(
        count(arrival).alias("n_reached"), count_if(arrival.isNull()).alias("n_closed")
    )
    # The horizon bounds the size of these window partitions, regardless of call volume.
    class_window = Window.partitionBy("event_type_value")
    asc_window = class_window.orderBy("minute")
    desc_window = class_window.orderBy(desc("minute"))
    n_reached = col("n_reached")
    n_waiting = F.sum(n_reached + col("n_closed")).over(desc_window)
    n_answered = F.sum(n_reached).over(class_window)
    return outcome_counts.withColumn("n_waiting", n_waiting).withColumns(
        {
            "share_reached": 1
            - product(1 - n_reached / col("n_waiting")).over(asc_window),
            "share_of_answered": try_divide(
                F.sum(n_reached).over(asc_window), n_answered
            ),
        }
    )
