"""Exact same-day nearest-neighbour search that scales to densely clustered points."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    radians,
    sin,
    sqrt,
    struct,
)

from sirengrid.functions.grid import CITY_GRID
from sirengrid.operators.joins import lookup
from sirengrid.runtime import materialize, materialize_with_size

EARTH_RADIUS_M = 6371000.0

LOCATION_KEYS = ["event_date", "lat", "lon"]
TILE_KEYS = ["event_date", "tile_y", "tile_x"]

# A tile splits into 4x4 subtiles. After sixteen splits it is under a micrometre wide, and any
# remaining points are compared pairwise.
SPLIT_FACTOR = 4
MAX_SPLIT_DEPTH = 16

# Added to each subtile's bounding radius to allow for floating-point error in the distances.
TOLERANCE_M = 1e-6


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in metres, which is exactly 0 for identical points."""
    hav_lat = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    hav_lon = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(hav_lat + cos(radians(lat1)) * cos(radians(lat2)) * hav_lon)
    return 2 * EARTH_RADIUS_M * asin(half_chord)


@dataclass(frozen=True)
class _Tiling:
    """A tiling of the city, sized so that a search circle overlaps at most a 2x2 block of tiles."""

    radius_m: float

    def position(self, lat_col: str, lon_col: str) -> tuple[Column, Column]:
        height = math.degrees(2.002 * self.radius_m / EARTH_RADIUS_M)
        width = height / math.cos(math.radians(CITY_GRID.north + height))
        return col(lat_col) / height, col(lon_col) / width

    def site_tile(self, depth: int, prefix: str = "tile") -> dict[str, Column]:
        y, x = self.position("site_lat", "site_lon")
        scale = SPLIT_FACTOR**depth
        return {f"{prefix}_y": floor(y * scale), f"{prefix}_x": floor(x * scale)}

    def probes(self, query_points: DataFrame) -> DataFrame:
        for name, position in zip(
            ("tile_y", "tile_x"), self.position("lat", "lon"), strict=True
        ):
            first_tile = floor(position - 0.5)
            query_points = query_points.withColumn(
                name, explode(array(first_tile, first_tile + 1))
            )
        return query_points


def find_nearest_within_radius(
    query_points: DataFrame,
    events: DataFrame,
    radius_m: float,
    max_sites_per_tile: int = 64,
) -> DataFrame:
    """For each distinct query point, count same-day events within the radius and find the nearest.

    Both inputs need `event_date`, plus `lat` and `lon` on the city grid; events also need a unique
    `id`. The result adds `n_within`, `nearest_id` (ties broken by lowest id) and `distance_m`, and
    omits query points with no events within the radius.

    Events at the same location are aggregated into a site. Query points are compared to individual
    sites only in tiles with at most `max_sites_per_tile`. Denser tiles are split, and each subtile
    is pruned or counted in bulk unless it crosses the search boundary or may hold the nearest site.
    """
    tiling = _Tiling(radius_m)
    probes = tiling.probes(query_points.select(LOCATION_KEYS).distinct())
    sites = events.groupBy(
        "event_date", col("lat").alias("site_lat"), col("lon").alias("site_lon")
    ).agg(count("*").alias("n"), F.min("id").alias("id"))

    partial_results = []
    for depth in range(MAX_SPLIT_DEPTH + 1):
        sites = materialize(sites.withColumns(tiling.site_tile(depth)))
        site_counts = sites.groupBy(TILE_KEYS).count()
        dense_tiles = materialize_with_size(
            site_counts.filter(col("count") > max_sites_per_tile).select(TILE_KEYS)
        )
        if dense_tiles.n_rows == 0 or depth == MAX_SPLIT_DEPTH:
            partial_results.append(_join_sites(probes, sites, radius_m))
            break
        partial_results.append(
            _join_sites(
                probes, sites.join(dense_tiles.table, TILE_KEYS, "left_anti"), radius_m
            )
        )
        sites = sites.join(dense_tiles.table, TILE_KEYS, "left_semi")
        subtiles = _summarize_subtiles(
            sites.withColumns(tiling.site_tile(depth + 1, "part"))
        )
        candidates = materialize(_join_subtiles(probes, subtiles, radius_m))
        partial_results.append(
            candidates.filter("counts_whole").select(*LOCATION_KEYS, "n")
        )
        probes = candidates.filter(~col("counts_whole")).select(
            *LOCATION_KEYS, col("part_y").alias("tile_y"), col("part_x").alias("tile_x")
        )

    matches = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_results
    )
    summary = matches.groupBy(LOCATION_KEYS).agg(
        F.sum("n").alias("n_within"), F.min("match").alias("match")
    )
    return summary.select(
        *LOCATION_KEYS, "n_within", "match.nearest_id", "match.distance_m"
    )


def _distance_to_site() -> Column:
    return great_circle_m(col("lat"), col("lon"), col("site_lat"), col("site_lon"))


def _join_sites(probes: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    candidates = probes.join(sites, TILE_KEYS).withColumn(
        "distance_m", _distance_to_site()
    )
    match = struct("distance_m", col("id").alias("nearest_id"))
    return candidates.filter(col("distance_m") <= radius_m).select(
        *LOCATION_KEYS, "n", match.alias("match")
    )


def _summarize_subtiles(sites: DataFrame) -> DataFrame:
    """Aggregate each subtile's sites into an event count, a centre and a bounding radius."""
    south = F.min("site_lat")
    north = F.max("site_lat")
    west, east = F.min("site_lon"), F.max("site_lon")
    lat, lon = (south + north) / 2, (west + east) / 2
    bounding_radius = greatest(
        great_circle_m(lat, lon, south, west), great_circle_m(lat, lon, north, west)
    )
    return sites.groupBy(*TILE_KEYS, "part_y", "part_x").agg(
        F.sum("n").alias("n"),
        (bounding_radius + TOLERANCE_M).alias("reach"),
        lat.alias("site_lat"),
        lon.alias("site_lon"),
    )


def _join_subtiles(
    probes: DataFrame, subtiles: DataFrame, radius_m: float
) -> DataFrame:
    candidates = lookup(probes, subtiles, TILE_KEYS, "inner").withColumn(
        "distance", _distance_to_site()
    )
    min_distance = col("distance") - col("reach")
    max_distance = col("distance") + col("reach")
    nearest_upper_bound = F.min(max_distance).over(Window.partitionBy(LOCATION_KEYS))
    can_count_in_bulk = (max_distance <= radius_m) & (
        min_distance > nearest_upper_bound
    )
    return candidates.filter(min_distance <= radius_m).select(
        *LOCATION_KEYS, "part_y", "part_x", "n", can_count_in_bulk.alias("counts_whole")
    )
