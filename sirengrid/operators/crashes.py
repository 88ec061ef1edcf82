"""Validate crash reports and count them by day and zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.functions.parsing import all_non_empty
from sirengrid.operators.joins import lookup
from sirengrid.operators.zones import filter_located, with_location

FIRST_YEAR = 2018
STATUS_KEPT = "kept"
DAY_ZONE_KEYS = ["event_date", "zone"]


def is_in_scope(first_year: int = FIRST_YEAR) -> Column:
    """Return whether a located report is from `first_year` or later and falls within a zone."""
    return (year("event_date") >= first_year) & col("zone").isNotNull()


def validate_crashes(
    reports: DataFrame, first_year: int = FIRST_YEAR, grid: Grid = CITY_GRID
) -> DataFrame:
    """Add location columns and a `status` to each report: 'kept', or the first failed check."""
    status = (
        when(~all_non_empty("crash_date", "latitude", "longitude"), "missing_field")
        .when(col("event_date").isNull(), "bad_date")
        .when(year("event_date") < first_year, "too_old")
        .when(col("lat").isNull() | col("lon").isNull(), "bad_point")
        .when(col("lat") == 0, "zero_latitude")
        .when(col("zone").isNull(), "off_grid")
        .otherwise(STATUS_KEPT)
    )
    return with_location(reports, "crash_date", grid).withColumn("status", status)


def locate_crashes(reports: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return reports from any year that have a valid date and fall within a zone."""
    return filter_located(with_location(reports, "crash_date", grid))


def filter_valid_crashes(reports: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return reports that pass validation, with their date, 32-bit coordinates and zone."""
    return locate_crashes(reports, grid).filter(is_in_scope())


def count_by_day_and_zone(crashes: DataFrame) -> DataFrame:
    """Count located crashes per day and zone as `accident_count`."""
    return crashes.groupBy(DAY_ZONE_KEYS).agg(count("*").alias("accident_count"))


def crash_counts(reports: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Count valid reports per day and zone. Reports are not deduplicated."""
    return count_by_day_and_zone(filter_valid_crashes(reports, grid))


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts or deltas per day and zone, dropping zero totals."""
    totals = counts.groupBy(DAY_ZONE_KEYS).agg(
        F.sum("accident_count").alias("accident_count")
    )
    return totals.filter(col("accident_count") != 0)


def with_crash_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Join `accident_count` on day and zone, defaulting to 0 where there were no crashes."""
    return lookup(df, counts, DAY_ZONE_KEYS).fillna({"accident_count": 0})
