"""Spatial aggregations of response time and activity by zone, borough and service area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
    to_json,
    try_divide,
    when,
)

from sirengrid.functions.categories import EVENT_CLASSES, lookup_borough, classify_event
from sirengrid.functions.grid import CITY_GRID
from sirengrid.operators import geodesy
from sirengrid.operators.frame import call_totals
from sirengrid.operators.ordering import histogram, quantile
from sirengrid.operators.zones import (
    build_grid_cells,
    to_matrix_rows,
    explode_neighbours,
)
from sirengrid.plans.inputs import load_calls, load_capped_calls, load_crashes
from sirengrid.runtime import materialize, observe_metrics
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import TEXT, read_export

ALL_CLASSES = -1
SWEPT_CELL_SIZES = (0.0025, 0.005, 0.01, 0.02)
INCOME_PER_REQUEST_UNIT = 1000


def _aggregate_response_by(calls: DataFrame, *keys: str) -> DataFrame:
    return calls.groupBy(*keys).agg(
        count("*").alias("n_calls"), avg(MINUTES_COL).alias("avg_response_time")
    )


def _borough_cells(spark: SparkSession) -> DataFrame:
    cells = build_grid_cells(spark)
    enriched = cells.withColumn(
        "found", lookup_borough(col("cell_lat"), col("cell_lon"))
    )
    return enriched.select(*cells.columns, "found.*")


def zone_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone of the city grid with its bounds, centre, call count and crash count."""
    calls = load_calls(spark, data_dir).groupBy("zone").agg(count("*").alias("n_calls"))
    crashes = (
        load_crashes(spark, data_dir).groupBy("zone").agg(count("*").alias("n_crashes"))
    )
    cells = (
        build_grid_cells(spark)
        .join(calls, "zone", "left")
        .join(crashes, "zone", "left")
    )
    return cells.fillna(0, ["n_calls", "n_crashes"])


def borough_income_heatmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each zone's borough, mean income, income-based request time and mean response time.

    Writes `request_time_matrix`, with a row per latitude and a column per longitude.
    """
    request_time = (col("mean_income") / INCOME_PER_REQUEST_UNIT).cast("int")
    cells = _borough_cells(spark).withColumn("request_time", request_time)
    longitudes = (
        CITY_GRID.west + (column_index + 0.5) * CITY_GRID.cell_size
        for column_index in range(CITY_GRID.n_columns)
    )
    columns = (f"request_time[{i}] AS `{lon:.5f}`" for i, lon in enumerate(longitudes))
    matrix = to_matrix_rows(cells.coalesce(1), "request_time").sortWithinPartitions(
        "grid_row"
    )
    out = open_output(spark, out_dir, data_dir)
    out.write(
        "request_time_matrix",
        matrix.selectExpr("round(cell_lat, 5) AS latitude", *columns),
    )

    zone_stats = cells.join(
        _aggregate_response_by(load_calls(spark, data_dir), "zone"), "zone", "left"
    )
    return zone_stats.select(
        "zone",
        "cell_lat",
        "cell_lon",
        "borough",
        "mean_income",
        "request_time",
        "avg_response_time",
    )


def zone_map_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a GeoJSON map layer of zone polygons with borough, call count and response time.

    Writes `zone_map` with one feature per line.
    """
    zones = _borough_cells(spark).join(
        _aggregate_response_by(load_calls(spark, data_dir), "zone"), "zone", "left"
    )
    properties = ("zone", "borough", "n_calls", "avg_response_time")
    # GeoJSON requires a closed, counterclockwise ring with longitude first.
    corners = (("xmin", "ymin"), ("xmax", "ymin"), ("xmax", "ymax"), ("xmin", "ymax"))
    ring = array(
        *(array(F.round(x, 7), F.round(y, 7)) for x, y in (*corners, corners[0]))
    )
    polygon = struct(lit("Polygon").alias("type"), array(ring).alias("coordinates"))
    feature = struct(
        lit("Feature").alias("type"),
        polygon.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    feature_json = to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    layer = materialize(zones.fillna({"n_calls": 0}).select(*properties, feature_json))
    open_output(spark, out_dir, data_dir).write(
        "zone_map", layer.select("feature"), TEXT
    )
    return layer


def borough_response_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response times by borough and event class for comparison with mean income.

    Class -1 is the rollup of all classes. `ratio_to_city` is the borough mean divided by the
    citywide mean for the class.
    """
    # Safe to broadcast: one row per zone (2,352), regardless of input size.
    boroughs = broadcast(_borough_cells(spark).select("zone", "borough", "mean_income"))
    classes = explode(array(classify_event(col("typ_desc")), lit(ALL_CLASSES)))
    calls = load_calls(spark, data_dir).join(boroughs, "zone")
    group_keys = ["borough", "event_type_value", "mean_income"]
    minute_counts = histogram(
        calls.withColumn("event_type_value", classes), MINUTES_COL, group_keys
    )

    n_calls = F.sum("n")
    total_minutes = F.sum(col("n") * col(MINUTES_COL))
    class_window = Window.partitionBy("event_type_value")
    city_mean = F.sum(total_minutes).over(class_window) / F.sum(n_calls).over(
        class_window
    )
    return minute_counts.groupBy(group_keys).agg(
        n_calls.alias("n_calls"),
        (total_minutes / n_calls).alias("avg_response_time"),
        quantile(MINUTES_COL, 50).alias("median_response_time"),
        quantile(MINUTES_COL, 90).alias("p90_response_time"),
        (total_minutes / n_calls / city_mean).alias("ratio_to_city"),
    )


def response_heat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of mean response time for each event class, with one array per grid row."""
    means = _aggregate_response_by(
        load_capped_calls(spark, data_dir), "event_type_value", "zone"
    )
    cells = build_grid_cells(spark).withColumn(
        "event_type_value", explode(lit(list(EVENT_CLASSES)))
    )
    cells = cells.join(means, ["event_type_value", "zone"], "left").fillna(
        {"n_calls": 0}
    )
    matrix = to_matrix_rows(
        cells, "avg_response_time", ["event_type_value"], sums=["n_calls"]
    )
    return matrix.withColumnRenamed("avg_response_time", "avg_response_times")


def grid_resolution_sweep(
    spark: SparkSession, data_dir: str, cell_sizes: Sequence[float] = SWEPT_CELL_SIZES
) -> DataFrame:
    """Aggregate calls and response time per cell at each size, to compare resolution and noise."""
    lat, lon = col("latitude"), col("longitude")
    cell_ids = array(
        *(CITY_GRID.resized(size).cell_of(lat, lon) for size in cell_sizes)
    )
    calls = load_calls(spark, data_dir)
    cell_calls = calls.select(
        posexplode(cell_ids).alias("grid_level", "cell_id"), MINUTES_COL
    ).dropna()
    cell_size = lit(list(cell_sizes))[col("grid_level")].alias("cell_size")
    return _aggregate_response_by(cell_calls, "grid_level", "cell_id").select(
        "grid_level", "cell_id", cell_size, "n_calls", "avg_response_time"
    )


def zone_neighbour_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth response time over each zone's 3x3 neighbourhood.

    `local_excess` is the zone's mean minus the mean over calls in the neighbouring zones.
    """
    zone_totals = load_capped_calls(spark, data_dir).groupBy("zone").agg(*call_totals())
    is_centre = col("zone") == col("neighbour")
    centre_calls, centre_minutes = (
        F.sum(when(is_centre, col(name)).otherwise(0))
        for name in ("n_calls", "total_minutes")
    )
    block_calls = F.sum("n_calls")
    block_minutes = F.sum("total_minutes")
    neighbour_mean = try_divide(
        block_minutes - centre_minutes, block_calls - centre_calls
    )
    blocks = explode_neighbours(zone_totals, "zone").groupBy("neighbour")
    return blocks.agg(
        centre_calls.alias("n_calls"),
        block_calls.alias("block_calls"),
        (block_minutes / block_calls).alias("smoothed_response_time"),
        (try_divide(centre_minutes, centre_calls) - neighbour_mean).alias(
            "local_excess"
        ),
    ).withColumnRenamed("neighbour", "zone")


def geodesic_square_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four corners of each valid service area's square on the WGS84 ellipsoid."""
    areas = read_export(spark, data_dir, "service_areas")
    return geodesy.compute_square_corners(geodesy.filter_valid_areas(areas))


def geodesic_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tile each service area with cells that measure one kilometre at any latitude.

    Areas with an invalid centre or side length are written to `rejected_areas` with the reason.
    """
    areas = read_export(spark, data_dir, "service_areas")
    validated, metrics = observe_metrics(
        geodesy.validate_areas(areas), areas=count("*"), rejected=count("problem")
    )
    out = open_output(spark, out_dir, data_dir)
    out.write(
        "rejected_areas",
        validated.select(*areas.columns, "problem").dropna(subset="problem"),
    )
    out.report("geodesic_grid", **metrics.get)
    return geodesy.build_kilometre_cells(geodesy.filter_valid_areas(areas))


def geodesic_cell_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call count and response time per one-kilometre cell of each service area.

    Areas may overlap, so a call is counted in every cell that contains it.
    """
    areas = geodesy.filter_valid_areas(read_export(spark, data_dir, "service_areas"))
    calls = load_calls(spark, data_dir).select(
        "zone", "latitude", "longitude", MINUTES_COL
    )
    cell_calls = geodesy.join_points_to_cells(
        calls, geodesy.build_kilometre_cells(areas, origins=("nw",))
    )
    return _aggregate_response_by(cell_calls, "area_id", "cell_id")
