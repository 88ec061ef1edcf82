"""Geodesic squares and one-kilometre grid cells on the WGS84 ellipsoid."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
    sequence,
    struct,
    when,
)

from sirengrid.functions.grid import CITY_GRID
from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_integer, read_number
from sirengrid.operators.joins import lookup

# WGS84 ellipsoid parameters.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)

KM_PER_DEGREE = 111
HALF_DIAGONAL_M_PER_KM = 1000 / math.sqrt(2)
MAX_LATITUDE = 80
MAX_SIDE_KM = 500

# The bearings of a square's corners from its centre, clockwise from north.
CORNER_BEARINGS = {"ne": 45, "se": 135, "sw": 225, "nw": 315}

# Each origin holds the bearing to the area's corner, then the bearing and distance in metres from
# that corner to the first cell. The legacy 'se' grid extends outside its area; it is kept for old maps.
GRID_ORIGINS = {"nw": (315, 135, HALF_DIAGONAL_M_PER_KM), "se": (135, 315, 1000.0)}

# Solves the direct geodesic problem, following T. Vincenty, "Direct and inverse solutions of geodesics
# on the ellipsoid with application of nested equations" (1975). Each step may depend on earlier ones.
_VINCENTY_SETUP = (
    {"_u": "atan((1 - _f) * tan(radians(_lat)))", "_az": "radians(_bearing)"},
    {"_sigma1": "atan2(tan(_u), cos(_az))", "_sin_alpha": "cos(_u) * sin(_az)"},
    {"_cos2_alpha": "1 - _sin_alpha * _sin_alpha"},
    {"_u2": "_cos2_alpha * _f * (2 - _f) / pow(1 - _f, 2)"},
    {
        "_a": "1 + _u2 / 16384 * (4096 + _u2 * (_u2 * (320 - 175 * _u2) - 768))",
        "_b": "_u2 / 1024 * (256 + _u2 * (_u2 * (74 - 47 * _u2) - 128))",
        "_c": "_f / 16 * _cos2_alpha * (4 + _f * (4 - 3 * _cos2_alpha))",
    },
    {"_arc": "_metres / (_polar * _a)"},
)
# Each iteration gains almost three digits of accuracy, so five reach double precision.
_VINCENTY_ITERATION = {
    "_sigma": """aggregate(sequence(1, 5), _arc, (s, i) -> _arc + _b * sin(s) * (
        cos(2 * _sigma1 + s) + _b / 4 * (
            cos(s) * cos(4 * _sigma1 + 2 * s)
            - _b / 6 * (4 * pow(sin(s), 2) - 3) * cos(6 * _sigma1 + 3 * s))))"""
}
_VINCENTY_DESTINATION = {
    "_end_lat": """degrees(atan2(
        sin(_u) * cos(_sigma) + cos(_u) * sin(_sigma) * cos(_az),
        (1 - _f) * hypot(_sin_alpha, sin(_u) * sin(_sigma) - cos(_u) * cos(_sigma) * cos(_az))))""",
    "_lon_gain": """degrees(
        atan2(sin(_sigma) * sin(_az), cos(_u) * cos(_sigma) - sin(_u) * sin(_sigma) * cos(_az))
        - (1 - _c) * _f * _sin_alpha * (_sigma + _c * sin(_sigma) * (
            cos(2 * _sigma1 + _sigma) + _c * cos(_sigma) * cos(4 * _sigma1 + 2 * _sigma))))""",
}


def wrap_longitude(lon: Column) -> Column:
    """Normalize a longitude to [-180, 180). The input must be within 360 degrees of that range."""
    return when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)


def with_destination_point(
    df: DataFrame, start: str, bearing: Column, distance_m: Column, end: str
) -> DataFrame:
    """Add `<end>_lat` and `<end>_lon`, the end of a geodesic from `<start>_lat` and `<start>_lon`."""
    input_cols = {
        "_lat": col(f"{start}_lat"),
        "_bearing": bearing,
        "_metres": distance_m,
        "_f": lit(FLATTENING),
        "_polar": lit(POLAR_RADIUS_M),
    }
    solved = df.withColumns(input_cols)
    for step in (*_VINCENTY_SETUP, _VINCENTY_ITERATION, _VINCENTY_DESTINATION):
        solved = solved.selectExpr(
            "*", *(f"{formula} AS {name}" for name, formula in step.items())
        )
    destination_cols = {
        f"{end}_lat": col("_end_lat"),
        f"{end}_lon": wrap_longitude(col(f"{start}_lon") + col("_lon_gain")),
    }
    # Block predicate pushdown, which would inline these steps into one enormous expression.
    return with_columns_once(solved, **destination_cols).select(
        *df.columns, *destination_cols
    )


def validate_areas(areas: DataFrame) -> DataFrame:
    """Parse each area's centre and side length, and add a `problem` code that is null if valid."""
    parsed = with_columns_once(
        areas,
        centre_lat=read_number("center_lat"),
        centre_lon=read_number("center_lon"),
        side=read_integer("side_km"),
    )

    def is_invalid(name: str, low: int, high: int) -> Column:
        return col(name).isNull() | ~col(name).between(low, high)

    problem = (
        when(is_invalid("centre_lat", -MAX_LATITUDE, MAX_LATITUDE), "bad_latitude")
        .when(is_invalid("centre_lon", -180, 180), "bad_longitude")
        .when(is_invalid("side", 1, MAX_SIDE_KM), "bad_side")
    )
    return parsed.withColumn("problem", problem)


def filter_valid_areas(areas: DataFrame) -> DataFrame:
    """Return the centre and side length of each area that passes validation."""
    valid = validate_areas(areas).filter(col("problem").isNull())
    return valid.select("area_id", "centre_lat", "centre_lon", "side")


def compute_square_corners(areas: DataFrame) -> DataFrame:
    """Compute the four corners of each valid area."""
    bearings = areas.withColumn("bearing", explode(lit(list(CORNER_BEARINGS.values()))))
    half_diagonal_m = col("side") * HALF_DIAGONAL_M_PER_KM
    corners = with_destination_point(
        bearings, "centre", col("bearing"), half_diagonal_m, "corner"
    )
    return corners.select("area_id", "bearing", "corner_lat", "corner_lon")


def build_kilometre_cells(
    areas: DataFrame, origins: tuple[str, ...] = tuple(GRID_ORIGINS)
) -> DataFrame:
    """Build each valid area's grid cells and their corners, numbered row by row from the north.

    The ellipsoid is symmetric about its polar axis and every meridian, so only two geodesics are
    solved per row, rather than four per cell. The results are then offset by each cell's longitude.
    """
    origin_params = array(
        *(struct(*map(lit, (name, *GRID_ORIGINS[name]))) for name in origins)
    )
    side = col("side")
    half_diagonal_m = lit(HALF_DIAGONAL_M_PER_KM)
    grids = areas.select(
        "*", inline(origin_params).alias("grid_origin", "outward", "inward", "inset")
    )
    grids = with_destination_point(
        grids, "centre", col("outward"), side * half_diagonal_m, "corner"
    )
    grids = with_destination_point(
        grids, "corner", col("inward"), col("inset"), "first"
    )

    indices = explode(sequence(lit(0), side - 1))
    grid_rows = grids.select("area_id", "grid_origin", side, "first_lat", "first_lon")
    grid_rows = grid_rows.withColumn("row", indices).withColumns(
        {
            "cell_lat": col("first_lat") - col("row") / KM_PER_DEGREE,
            "cell_lon": lit(0.0),
        }
    )
    grid_rows = grid_rows.repartition(
        areas.sparkSession.sparkContext.defaultParallelism, "area_id", "row"
    )
    grid_rows = with_destination_point(
        grid_rows, "cell", lit(CORNER_BEARINGS["ne"]), half_diagonal_m, "top"
    )
    grid_rows = with_destination_point(
        grid_rows, "cell", lit(CORNER_BEARINGS["se"]), half_diagonal_m, "bottom"
    )

    km_per_degree_lon = KM_PER_DEGREE * cos(radians("first_lat"))
    lon = col("first_lon") + col("column") / km_per_degree_lon
    corner_edges = {
        "ne": ("top", 1),
        "se": ("bottom", 1),
        "sw": ("bottom", -1),
        "nw": ("top", -1),
    }
    corner_cols = []
    for corner, (edge, direction) in corner_edges.items():
        corner_lon = wrap_longitude(lon + direction * col(f"{edge}_lon"))
        corner_cols += [
            col(f"{edge}_lat").alias(f"{corner}_lat"),
            corner_lon.alias(f"{corner}_lon"),
        ]
    return grid_rows.withColumn("column", indices).select(
        "area_id",
        "grid_origin",
        (col("row") * side + col("column")).alias("cell_id"),
        "cell_lat",
        wrap_longitude(lon).alias("cell_lon"),
        *corner_cols,
    )


def join_points_to_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each point with a `zone` to every cell whose quadrilateral strictly contains it.

    Cells are indexed by the few zones they overlap, which turns the spatial join into an
    equi-join on zone. Cells that cross the antimeridian match no points.
    """
    west = least("nw_lon", "sw_lon")
    east = greatest("ne_lon", "se_lon")
    no_wraparound = (col("nw_lon") < col("ne_lon")) & (col("sw_lon") < col("se_lon"))
    grid_columns = sequence(floor(CITY_GRID.x(west)), floor(CITY_GRID.x(east)))
    grid_rows = sequence(
        floor(CITY_GRID.y(col("ne_lat"))), floor(CITY_GRID.y(col("se_lat")))
    )
    cells_by_zone = (
        cells.filter(no_wraparound)
        .withColumn("_column", explode(grid_columns))
        .withColumn("_row", explode(grid_rows))
        .select(
            *cells.columns, CITY_GRID.cell_at(col("_column"), col("_row")).alias("zone")
        )
        .dropna(subset="zone")
    )
    lat = col("latitude").cast("double")
    lon = col("longitude").cast("double")

    def is_right_of_edge(start: str, end: str) -> Column:
        lat0 = col(f"{start}_lat")
        lon0 = col(f"{start}_lon")
        delta_lat = col(f"{end}_lat") - lat0
        delta_lon = col(f"{end}_lon") - lon0
        return delta_lon * (lat - lat0) < delta_lat * (lon - lon0)

    clockwise_corners = list(CORNER_BEARINGS)
    is_inside = reduce(
        and_,
        map(
            is_right_of_edge,
            clockwise_corners,
            clockwise_corners[1:] + clockwise_corners[:1],
        ),
    )
    return lookup(points, cells_by_zone, ["zone"], "inner").filter(is_inside)
