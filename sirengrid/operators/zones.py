"""Assigning rows to city grid zones and building tables indexed by that grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    dayofyear,
    explode,
    lit,
    struct,
)

from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_date, read_number


def with_location(
    df: DataFrame,
    date_col: str | None = None,
    grid: Grid = CITY_GRID,
    narrow: bool = True,
) -> DataFrame:
    """Parse the `latitude` and `longitude` strings into `lat` and `lon`, and assign a `zone`.

    If given, `date_col` is parsed into `event_date`. Undetermined values are null; no rows are dropped.
    The zone is computed from 32-bit floats to match the stored coordinates, unless `narrow` is false.
    """
    parsed_cols = {"lat": read_number("latitude"), "lon": read_number("longitude")}
    if date_col is not None:
        parsed_cols["event_date"] = read_date(date_col)
    coordinates = (
        col(name).cast("float" if narrow else "double") for name in ("lat", "lon")
    )
    return with_columns_once(
        with_columns_once(df, **parsed_cols), zone=grid.cell_of(*coordinates)
    )


def with_float_coordinates(df: DataFrame) -> DataFrame:
    """Replace the `latitude` and `longitude` strings with the 32-bit floats used to assign the zone."""
    return df.withColumns(
        {"latitude": col("lat").cast("float"), "longitude": col("lon").cast("float")}
    )


def filter_located(df: DataFrame) -> DataFrame:
    """Filter the output of `with_location` to rows that have both a date and a zone."""
    located = df.dropna(subset=["event_date", "zone"])
    return with_float_coordinates(located).withColumn(
        "day_of_year", dayofyear("event_date")
    )


def build_grid_cells(spark: SparkSession, grid: Grid = CITY_GRID) -> DataFrame:
    """Return every zone of a grid with its column, row, bounds and centre."""
    zone = col("id").cast("int")
    column = col("grid_column")
    row = col("grid_row")
    cell_size = grid.cell_size
    xmin = grid.west + column * cell_size
    ymax = grid.north - row * grid.row_height
    cells = spark.range(grid.n_cells).select(
        zone.alias("zone"),
        grid.column_of(zone).alias("grid_column"),
        grid.row_of(zone).alias("grid_row"),
    )
    return cells.withColumns(
        {
            "xmin": xmin,
            "xmax": xmin + cell_size,
            "ymin": ymax - grid.row_height,
            "ymax": ymax,
            "cell_lat": grid.north - (row + 0.5) * grid.row_height,
            "cell_lon": grid.west + (column + 0.5) * cell_size,
        }
    )


def explode_neighbours(
    cells: DataFrame, cell_col: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Explode each row into one row per `neighbour` in the 3x3 block centred on its cell."""
    offsets = explode(lit([-1, 0, 1]))
    exploded = cells.withColumn("_east", offsets).withColumn("_south", offsets)
    neighbour = grid.neighbour(col(cell_col), col("_east"), col("_south"))
    exploded = exploded.withColumn("neighbour", neighbour).drop("_east", "_south")
    return exploded.filter(col("neighbour").isNotNull())


def to_matrix_rows(
    cells: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `build_grid_cells` output to one row per latitude, with `value_col` as a west-to-east array."""
    sorted_cells = array_sort(collect_list(struct("grid_column", value_col)))
    return cells.groupBy(*group_by, "grid_row", "cell_lat").agg(
        *(F.sum(name).alias(name) for name in sums),
        sorted_cells[value_col].alias(value_col)
    )
