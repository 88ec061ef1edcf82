"""A regular longitude/latitude grid. Cell lookup is arithmetic, which avoids a spatial join."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import floor, when


@dataclass(frozen=True)
class Grid:
    """A grid over a bounding box, with cell ids in column-major order from the north-west corner.

    All values are in degrees. Cells are `cell_size` wide, and square unless `cell_height` is set.
    The last column and row extend beyond the bounding box.
    """

    west: float
    east: float
    south: float
    north: float
    cell_size: float
    cell_height: float | None = None

    def __post_init__(self) -> None:
        extents = (
            self.east - self.west,
            self.north - self.south,
            self.cell_size,
            self.row_height,
        )
        if not all(extent > 0 for extent in extents):
            raise ValueError(f"{self} has no cells")
        if self.n_cells >= 2**31:
            raise ValueError(f"{self} has more cells than 32-bit ids can number")

    @property
    def row_height(self) -> float:
        return self.cell_size if self.cell_height is None else self.cell_height

    @property
    def n_columns(self) -> int:
        return math.ceil((self.east - self.west) / self.cell_size)

    @property
    def n_rows(self) -> int:
        return math.ceil((self.north - self.south) / self.row_height)

    @property
    def n_cells(self) -> int:
        return self.n_columns * self.n_rows

    def resized(self, cell_size: float) -> "Grid":
        """Return a grid with the same bounding box and square cells of the given size."""
        return replace(self, cell_size=cell_size, cell_height=None)

    def x(self, lon: Column) -> Column:
        """Convert a longitude to a fractional cell offset from the western edge."""
        return (lon.cast("double") - self.west) / self.cell_size

    def y(self, lat: Column) -> Column:
        """Convert a latitude to a fractional cell offset from the northern edge."""
        return (self.north - lat.cast("double")) / self.row_height

    def cell_at(self, column: Column, row: Column) -> Column:
        """Return the cell id for a column and row index, or null if out of bounds."""
        in_bounds = column.between(0, self.n_columns - 1) & row.between(
            0, self.n_rows - 1
        )
        return when(in_bounds, (column * self.n_rows + row).cast("int"))

    def cell_of(self, lat: Column, lon: Column) -> Column:
        """Return a point's cell id, or null if it is on a cell boundary or outside the grid."""
        x, y = self.x(lon), self.y(lat)
        column, row = floor(x), floor(y)
        return when((x > column) & (y > row), self.cell_at(column, row))

    def column_of(self, cell: Column) -> Column:
        """Return a cell's column index, counted from the west."""
        return floor(cell / self.n_rows).cast("int")

    def row_of(self, cell: Column) -> Column:
        """Return a cell's row index, counted from the north."""
        return cell % self.n_rows

    def neighbour(self, cell: Column, dx: Column, dy: Column) -> Column:
        """Return the cell `dx` columns east and `dy` rows south of `cell`, without wrapping."""
        return self.cell_at(self.column_of(cell) + dx, self.row_of(cell) + dy)


# Grid over the city's bounding box. Each cell is a zone, about a kilometre wide.
CITY_GRID = Grid(
    west=-74.25559, east=-73.70001, south=40.49612, north=40.91553, cell_size=0.01
)
