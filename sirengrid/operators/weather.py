"""Daily weather: parsing, deduplication by date, data quality checks and gap filling.

Parseable dates span 200 years, so a table with one row per date has at most 73,049 rows. That
bound makes the broadcast join and unpartitioned windows in this module safe.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    last,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_date, read_iso_date, read_number


class WeatherLayout(NamedTuple):
    """A weather source's name, date format and column mapping."""

    source: str
    date: str
    iso_dates: bool
    prcp: str
    tmin: str
    tmax: str


STATION_EXPORT = WeatherLayout("daily", "obs_date", True, "prcp", "tmin", "tmax")
MANUAL_SHEET = WeatherLayout(
    "sheet", "sheet_day", False, "precip_in_inches", "low_in_f", "high_in_f"
)


def parse_weather_readings(
    export: DataFrame, layout: WeatherLayout = STATION_EXPORT
) -> DataFrame:
    """Parse a weather export into typed readings, dropping rows without a valid date."""
    parsed = with_columns_once(
        export,
        event_date=(read_iso_date if layout.iso_dates else read_date)(layout.date),
        prcp=read_number(layout.prcp),
        tmin=read_number(layout.tmin),
        tmax=read_number(layout.tmax),
    )
    return parsed.filter(col("event_date").isNotNull()).select(
        lit(layout.source).alias("weather_source"),
        "line_no",
        "event_date",
        "prcp",
        "tmin",
        "tmax",
        ((col("tmin") + col("tmax")) / 2).alias("tavg"),
    )


def build_daily_weather(export: DataFrame) -> DataFrame:
    """Return `prcp` and `tavg` from each date's first reading, along with its number of readings."""
    first_values = (min_by(name, "line_no").alias(name) for name in ("prcp", "tavg"))
    by_date = parse_weather_readings(export).groupBy("event_date")
    return by_date.agg(*first_values, count("*").alias("n_lines"))


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the day's `prcp` and `tavg`, null where unknown. `weather` must have one row per date."""
    daily_weather = broadcast(weather.select("event_date", "prcp", "tavg"))
    return df.join(daily_weather, "event_date", "left")


def _build_date_spine(readings: DataFrame, *group_by: str) -> DataFrame:
    days = sequence(F.min("event_date"), F.max("event_date"))
    date_ranges = readings.groupBy(*group_by).agg(days.alias("days"))
    return date_ranges.select(*group_by, explode("days").alias("event_date"))


def find_calendar_issues(readings: DataFrame) -> DataFrame:
    """Find dates in each source's range with missing, duplicate, conflicting or incomplete readings."""
    day_keys = ["weather_source", "event_date"]
    daily_stats = readings.groupBy(day_keys).agg(
        count("*").alias("n_lines"),
        count_distinct(struct("prcp", "tmin", "tmax")).alias("n_variants"),
        bool_or(col("prcp").isNull() | col("tavg").isNull()).alias("has_gap"),
    )
    problem = (
        when(col("n_lines") == 0, "missing")
        .when(col("n_variants") > 1, "conflict")
        .when(col("n_lines") > 1, "repeat")
        .when(col("has_gap"), "incomplete")
    )
    days = (
        _build_date_spine(readings, "weather_source")
        .join(daily_stats, day_keys, "left")
        .fillna({"n_lines": 0})
    )
    return days.select(*day_keys, problem.alias("problem"), "n_lines").dropna(
        subset="problem"
    )


def fill_weather_gaps(*sources: DataFrame) -> DataFrame:
    """Merge the sources, highest priority first, into one row per day of their overall date range.

    Each day uses the first complete reading from the highest-priority source that has one. Days
    without one are forward-filled. Values from different readings are never mixed.
    """
    ranked_sources = (
        readings.withColumn("trust", lit(priority))
        for priority, readings in enumerate(sources)
    )
    readings = reduce(DataFrame.unionByName, ranked_sources)
    reading = struct(
        "weather_source", col("event_date").alias("observed_on"), "prcp", "tavg"
    )
    observed = (
        readings.dropna(subset=["prcp", "tavg"])
        .groupBy("event_date")
        .agg(min_by(reading, struct("trust", "line_no")).alias("own"))
    )
    latest_reading = last("own", ignorenulls=True).over(Window.orderBy("event_date"))
    days = (
        _build_date_spine(readings)
        .join(observed, "event_date", "left")
        .withColumn("taken", latest_reading)
    )
    fallback_source = when(col("taken").isNull(), "none").otherwise("carried")
    return days.select(
        "event_date",
        coalesce("own.weather_source", fallback_source).alias("weather_source"),
        "taken.observed_on",
        "taken.prcp",
        "taken.tavg",
    )
