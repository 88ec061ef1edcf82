"""Analysis of response time against weather, crash counts and precinct workload."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline_outer,
    lit,
    posexplode,
    struct,
    when,
)

from sirengrid.functions.statistics import correlation, intercept, slope
from sirengrid.operators.crashes import DAY_ZONE_KEYS
from sirengrid.operators.frame import call_totals, has_weather, is_slow
from sirengrid.operators.ordering import with_running_totals
from sirengrid.operators.weather import with_weather
from sirengrid.plans.inputs import (
    load_calls,
    load_capped_calls,
    load_crash_counts,
    load_frame,
    load_weather,
)
from sirengrid.sources.schemas import MINUTES_COL

CORRELATED_FEATURES = ("tavg", "prcp", "event_type_value", "zone", "day_of_year")
LOCAL_FEATURES = ("tavg", "prcp", "accident_count")
HEAVY_RAIN_INCHES = 0.5
TEMPERATURE_BAND_F = 10


def feature_correlations(
    spark: SparkSession, data_dir: str, frame_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of response time with each of `CORRELATED_FEATURES`.

    Only rows with complete weather data are used. If `frame_dir` is set, read a stored training
    frame instead of building it from the exports.
    """
    if frame_dir is None:
        frame = with_weather(
            load_capped_calls(spark, data_dir), load_weather(spark, data_dir)
        )
    else:
        frame = load_frame(spark, data_dir, frame_dir)
    correlations = frame.filter(has_weather()).agg(
        count("*").alias("n_rows"),
        *(correlation(name, MINUTES_COL).alias(name) for name in CORRELATED_FEATURES),
    )
    unpivoted = correlations.unpivot(
        "n_rows", list(CORRELATED_FEATURES), "feature", "correlation"
    )
    return unpivoted.select("feature", "n_rows", "correlation")


def zone_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress response time separately on temperature, precipitation and crash count per zone."""
    effects = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("n_rows"),
            correlation(name, MINUTES_COL).alias("correlation"),
            slope(name, MINUTES_COL).alias("slope"),
            intercept(name, MINUTES_COL).alias("intercept"),
        )
        for name in LOCAL_FEATURES
    )
    by_zone = load_frame(spark, data_dir).filter(has_weather()).groupBy("zone")
    return by_zone.agg(array(*effects).alias("effects")).select(
        "zone", inline_outer("effects")
    )


def weather_response_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume and response time by rainfall band and ten-degree temperature band."""
    by_date = load_calls(spark, data_dir).groupBy("event_date")
    daily_totals = by_date.agg(*call_totals(), count_if(is_slow()).alias("n_slow"))
    daily_totals = with_weather(daily_totals, load_weather(spark, data_dir)).filter(
        has_weather()
    )
    rain_band = when(col("prcp") <= 0, "dry").when(
        col("prcp") < HEAVY_RAIN_INCHES, "light"
    )
    temperature_band = floor(col("tavg") / TEMPERATURE_BAND_F) * float(
        TEMPERATURE_BAND_F
    )
    by_band = daily_totals.groupBy(
        rain_band.otherwise("heavy").alias("rain_band"),
        temperature_band.try_cast("int").alias("temperature_band"),
    )
    return by_band.agg(
        F.sum("n_calls").alias("n_calls"),
        count("*").alias("n_days"),
        avg("n_calls").alias("calls_per_day"),
        (F.sum("total_minutes") / F.sum("n_calls")).alias("avg_response_time"),
        (F.sum("n_slow") / F.sum("n_calls")).alias("slow_share"),
    )


def crash_load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response time by the zone's daily crash count.

    Busy zones have both more crashes and different travel times. To control for this, `avg_excess`
    compares each call with the mean for its zone and event class.
    """
    calls = load_capped_calls(spark, data_dir)
    daily = calls.groupBy(*DAY_ZONE_KEYS, "event_type_value").agg(*call_totals())
    window = Window.partitionBy("zone", "event_type_value")
    baseline_mean = F.sum("total_minutes").over(window) / F.sum("n_calls").over(window)
    daily = daily.withColumn(
        "excess", col("total_minutes") - col("n_calls") * baseline_mean
    )
    daily = daily.join(load_crash_counts(spark, data_dir), DAY_ZONE_KEYS, "left")
    by_crash_count = daily.fillna({"accident_count": 0}).groupBy("accident_count")
    return by_crash_count.agg(
        F.sum("n_calls").alias("n_calls"),
        count_distinct(*DAY_ZONE_KEYS).alias("n_zone_days"),
        (F.sum("total_minutes") / F.sum("n_calls")).alias("avg_response_time"),
        (F.sum("excess") / F.sum("n_calls")).alias("avg_excess"),
    )


def dispatch_load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response time by the number of other calls open in the precinct at dispatch.

    Concurrent calls are counted with a running total over open and close events, which avoids a
    self-join.
    """
    calls = load_calls(spark, data_dir, ["close_second"]).filter(col("precinct") != "")
    has_duration = col("close_second") > col("dispatch_second")
    event_times = array("dispatch_second", when(has_duration, col("close_second")))
    events = calls.select(
        "precinct",
        MINUTES_COL,
        has_duration.alias("opens"),
        posexplode(event_times).alias("end", "second"),
    )
    is_dispatch = col("end") == 0
    n_opened = count_if(is_dispatch & col("opens"))
    totals_per_second = (
        events.dropna(subset="second")
        .groupBy("precinct", "second")
        .agg(
            count_if(is_dispatch).alias("n_calls"),
            F.sum(when(is_dispatch, col(MINUTES_COL))).alias("total_minutes"),
            n_opened.alias("opened"),
            (n_opened - count_if(~is_dispatch)).alias("change"),
        )
    )
    # Exclude calls that open or close in the same second as the dispatch.
    open_calls = col("running_change") - col("opened")
    return (
        with_running_totals(totals_per_second, ["change"], ["second"], ["precinct"])
        .filter(col("n_calls") > 0)
        .groupBy("precinct", open_calls.alias("open_calls"))
        .agg(
            F.sum("n_calls").alias("n_calls"),
            (F.sum("total_minutes") / F.sum("n_calls")).alias("avg_response_time"),
        )
    )
