"""Crash hotspot detection and matching of vehicle accident calls to crashes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    year,
)

from sirengrid.functions.grid import CITY_GRID
from sirengrid.operators.calls import is_vehicle_accident
from sirengrid.operators.components import label_connected_regions
from sirengrid.operators.crashes import DAY_ZONE_KEYS
from sirengrid.operators.joins import lookup
from sirengrid.operators.proximity import LOCATION_KEYS, find_nearest_within_radius
from sirengrid.plans.inputs import (
    load_calls,
    load_crash_counts,
    load_crashes,
    load_located_crashes,
)
from sirengrid.runtime import materialize

ALL_YEARS = 0


def crash_hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` (day, zone) pairs by crash count for each year, and overall as year 0."""
    list_year = explode(array(year("event_date"), lit(ALL_YEARS)))
    rank_window = Window.partitionBy("list_year").orderBy(
        desc("accident_count"), *DAY_ZONE_KEYS
    )
    return (
        load_crash_counts(spark, data_dir)
        .withColumn("list_year", list_year)
        .withColumn("hotspot_rank", row_number().over(rank_window))
        .filter(col("hotspot_rank") <= top)
        .select("list_year", "hotspot_rank", *DAY_ZONE_KEYS, "accident_count")
    )


def crash_corridors(
    spark: SparkSession, data_dir: str, cell_size: float = 0.0025
) -> DataFrame:
    """Group adjacent grid cells with above-average crash counts into hotspots and corridors."""
    grid = CITY_GRID.resized(cell_size)
    cell_id = grid.cell_of(col("latitude"), col("longitude")).alias("cell_id")
    by_cell = load_crashes(spark, data_dir).groupBy(cell_id)
    cell_counts = materialize(by_cell.agg(count("*").alias("n_crashes"))).dropna()
    hotspot_cells = cell_counts.filter(
        col("n_crashes") > cell_counts.select(avg("n_crashes")).scalar()
    )
    corridor_window = Window.partitionBy("region_id")
    return label_connected_regions(hotspot_cells, grid).select(
        "cell_id",
        "n_crashes",
        col("region_id").alias("corridor_id"),
        count("*").over(corridor_window).alias("corridor_cells"),
        F.sum("n_crashes").over(corridor_window).alias("corridor_crashes"),
    )


def nearest_crash_match(
    spark: SparkSession, data_dir: str, radius_m: float = 500.0
) -> DataFrame:
    """Match each vehicle accident call to the nearest same-day crash, regardless of zone.

    Also counts the candidate crashes within `radius_m`, which indicates how ambiguous the match is.
    """
    calls = load_calls(spark, data_dir).filter(is_vehicle_accident())
    calls = materialize(calls.select("row_id", *LOCATION_KEYS))
    reports = load_located_crashes(spark, data_dir)
    crashes = reports.select(col("collision_id").alias("id"), *LOCATION_KEYS).distinct()
    return lookup(
        calls, find_nearest_within_radius(calls, crashes, radius_m), LOCATION_KEYS
    ).select(
        "row_id",
        "event_date",
        coalesce("n_within", lit(0)).alias("n_candidates"),
        col("nearest_id").alias("collision_id"),
        "distance_m",
    )
