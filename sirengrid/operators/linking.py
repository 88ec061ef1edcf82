"""Spatiotemporal clustering of events without all-pairs comparisons in dense areas.

Events are bucketed into space-time boxes small enough that all events in a box are linked. Two
neighbouring boxes are linked if any pair of their events is. One representative event per box resolves
most pairs, and bounding boxes prune most others. Unresolved boxes are subdivided and checked again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from sirengrid.functions.grid import CITY_GRID
from sirengrid.operators.components import build_star_forest
from sirengrid.operators.joins import salted_join
from sirengrid.operators.proximity import EARTH_RADIUS_M, great_circle_m
from sirengrid.runtime import materialize, observe_metrics
from sirengrid.sources.tables import spooling

# A box splits into four along each axis. At the maximum depth, it is a single time and location.
SPLIT_FACTOR = 4
MAX_SPLIT_DEPTH = 10

# Maximum distance between directly linked events along each axis, in boxes.
_NEIGHBOUR_RADIUS = {"second": 1, "lat": 2, "lon": 2}


@dataclass(frozen=True)
class LinkThresholds:
    """Maximum distance and time difference (inclusive) for linking two events of the same kind."""

    metres: float = 200.0
    seconds: int = 900

    def box(self, depth: int) -> Column:
        """Return the box key of an event on the city grid. At depth 0, the diagonal is just under `metres`."""
        if depth == MAX_SPLIT_DEPTH:
            return struct("kind", *_NEIGHBOUR_RADIUS)
        height = math.degrees(0.999 * self.metres / math.sqrt(2) / EARTH_RADIUS_M)
        width = height / math.cos(math.radians(CITY_GRID.south - CITY_GRID.row_height))
        sizes = {"second": self.seconds + 1, "lat": height, "lon": width}
        indices = (
            floor(col(axis) / size * SPLIT_FACTOR**depth).alias(axis)
            for axis, size in sizes.items()
        )
        return struct("kind", *indices)

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two events are within both thresholds."""
        distance_m = great_circle_m(
            left["lat"], left["lon"], right["lat"], right["lon"]
        )
        return (F.abs(left["second"] - right["second"]) <= self.seconds) & (
            distance_m <= self.metres
        )

    def may_hold(self, left: Column, right: Column) -> Column:
        """Check whether two bounding boxes may be linked, using the grid's shortest degree of longitude."""
        time_gap, lat_gap, lon_gap = (
            greatest(
                left.low[axis] - right.high[axis],
                right.low[axis] - left.high[axis],
                lit(0),
            )
            for axis in _NEIGHBOUR_RADIUS
        )
        min_distance_m = great_circle_m(
            lit(CITY_GRID.north), lit(0.0), lat_gap + CITY_GRID.north, lon_gap
        )
        return (time_gap <= self.seconds) & (min_distance_m <= self.metres + 1e-6)


def group_linked_events(events: DataFrame, thresholds: LinkThresholds) -> DataFrame:
    """Return each event's `id` and `group_id`, the lowest id in its connected component.

    `events` must be materialized and have a unique `id`, plus `kind`, `second`, `lat` and `lon`.
    """
    bucketed = events.withColumn("box", thresholds.box(0))
    boxes = materialize(_compute_box_bounds(bucketed, "box"))
    members = salted_join(
        bucketed, boxes.select("box", "n_rows", "outline.name"), ["box"], ["id"]
    )
    members = materialize(members.drop("box", "n_rows"))
    pair_ids = col("one.name").alias("low"), col("other.name").alias("high")
    links = _find_links(
        members, _find_neighbour_pairs(boxes).select(*pair_ids, "*"), thresholds
    )
    roots = build_star_forest(reduce(DataFrame.union, links)).toDF("root", "name")
    grouped = members.join(roots, "name", "left")
    return grouped.select("id", coalesce("root", "name").alias("group_id"))


def _find_links(
    members: DataFrame, pairs: DataFrame, thresholds: LinkThresholds
) -> Iterator[DataFrame]:
    """Yield the linked pairs of top-level boxes (`low`, `high`) found in each iteration."""
    left, right = col("one"), col("other")
    is_linked = thresholds.holds(left["event"], right["event"])
    needs_split = ~is_linked & ((left.low != left.high) | (right.low != right.high))
    pair_ids = struct(left["name"].alias("left"), right["name"].alias("right"))
    is_unresolved = ~col("is_linked") & (F.size("open") > 0)
    with spooling(members.sparkSession) as spool:
        for depth in count(1):
            link_status = (
                pairs.filter(thresholds.may_hold(left, right))
                .groupBy("low", "high")
                .agg(bool_or(is_linked), collect_list(when(needs_split, pair_ids)))
                .toDF("low", "high", "is_linked", "open")
            )
            link_status, metrics = observe_metrics(
                link_status, n_in_doubt=count_if(is_unresolved)
            )
            link_status = materialize(link_status)
            yield link_status.filter("is_linked").select("low", "high")
            if not metrics.get["n_in_doubt"]:
                return
            unresolved_pairs = link_status.filter(is_unresolved).select(
                "low", "high", inline("open")
            )
            unresolved_ids = unresolved_pairs.select(
                explode(array("left", "right")).alias("name")
            )
            members = spool(members.join(unresolved_ids, "name", "left_semi"))
            members, pairs = _split_boxes(
                members, unresolved_pairs, thresholds.box(depth)
            )


def _compute_box_bounds(events: DataFrame, *box_keys: str) -> DataFrame:
    """Compute each box's row count, bounds and lowest-id event, whose id also identifies the box."""
    representative = struct(
        *(min_by(axis, "id").alias(axis) for axis in _NEIGHBOUR_RADIUS)
    )
    low, high = (
        struct(*(agg_fn(axis).alias(axis) for axis in _NEIGHBOUR_RADIUS))
        for agg_fn in (F.min, F.max)
    )
    box_summary = struct(
        F.min("id").alias("name"),
        representative.alias("event"),
        low.alias("low"),
        high.alias("high"),
    )
    return events.groupBy(*box_keys).agg(
        F.count("*").alias("n_rows"), box_summary.alias("outline")
    )


def _find_neighbour_pairs(boxes: DataFrame) -> DataFrame:
    """Find candidate pairs of neighbouring boxes by self-joining on tiles of at most 32 boxes."""
    probes = tiled = boxes.withColumn("kind", col("box.kind"))
    for axis, radius in _NEIGHBOUR_RADIUS.items():
        box_tile, first_tile = (
            floor((col("box")[axis] - offset) / (2 * radius)) for offset in (0, radius)
        )
        tiled = tiled.withColumn(axis, box_tile)
        probes = probes.withColumn(axis, explode(array(first_tile, first_tile + 1)))
    tile_keys = ["kind", *_NEIGHBOUR_RADIUS]
    candidates = probes.select(*tile_keys, col("outline").alias("one")).join(
        tiled.select(*tile_keys, col("outline").alias("other")), tile_keys
    )
    return candidates.filter(col("one.name") < col("other.name")).select("one", "other")


def _split_boxes(
    members: DataFrame, unresolved_pairs: DataFrame, child_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Subdivide unresolved boxes, returning their events labelled by child box and the child box pairs."""
    members = members.withColumn("box", child_key).withColumnRenamed("name", "whole")
    child_boxes = materialize(_compute_box_bounds(members, "whole", "box"))
    child_ids = child_boxes.select("whole", "box", "n_rows", "outline.name")
    members = salted_join(members, child_ids, ["whole", "box"], ["id"]).drop(
        "whole", "box", "n_rows"
    )
    child_bounds = child_boxes.select("whole", "outline")
    pairs = unresolved_pairs.join(child_bounds.toDF("left", "one"), "left")
    return members, pairs.join(child_bounds.toDF("right", "other"), "right")
