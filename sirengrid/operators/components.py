"""Connected components of a graph, and connected regions of grid cells."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from sirengrid.functions.grid import Grid
from sirengrid.operators.joins import salted_join
from sirengrid.runtime import materialize, observe_metrics
from sirengrid.sources.tables import spooling

# Checkpoints are cheaper, but a table must be written at this interval to reset size estimates.
PASSES_PER_CHECKPOINT = 3


def label_connected_regions(cells: DataFrame, grid: Grid) -> DataFrame:
    """Add `region_id`, the minimum `cell_id` reachable through shared edges and corners.

    Contiguous runs of cells in a grid column are collapsed first, which greatly shrinks the graph.
    Group sizes are bounded by the grid size, regardless of the number of events per cell.
    """
    cell = col("cell_id")
    column_window = Window.partitionBy(grid.column_of(cell)).orderBy(cell)
    run_start = when(~lag(cell).over(column_window).eqNullSafe(cell - 1), cell)
    starts = cells.withColumn("run", run_start)
    runs = materialize(starts.withColumn("run", F.max("run").over(column_window)))

    east_cells = array(
        *(grid.neighbour(cell, lit(1), lit(south)) for south in (-1, 0, 1))
    )
    neighbours = runs.select(
        col("run").alias("low"), explode(east_cells).alias("cell_id")
    )
    edges = neighbours.join(runs, "cell_id").select("low", col("run").alias("high"))
    roots = build_star_forest(edges).select(
        col("high").alias("run"), col("low").alias("root")
    )
    labelled = runs.join(roots, "run", "left")
    return labelled.select(*cells.columns, coalesce("root", "run").alias("region_id"))


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Rewire `low` < `high` edges until each node links directly to its component's minimum node.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014). The number of passes grows with the logarithm of a component's
    size, not with its diameter. Neighbours are only aggregated, never collected into a list, so it
    is safe for one node to be connected to all others.
    """
    with spooling(edges.sparkSession) as spool:
        for iteration in count():
            checkpoint = (
                spool
                if iteration % PASSES_PER_CHECKPOINT == PASSES_PER_CHECKPOINT - 1
                else materialize
            )
            edges = checkpoint(edges.distinct())
            next_edges = _apply_star_step(edges, is_large_star=iteration % 2 == 0)
            if next_edges is None:
                return materialize(edges) if checkpoint is spool else edges
            edges = next_edges


def _apply_star_step(edges: DataFrame, is_large_star: bool) -> DataFrame | None:
    """Return the edges after one star operation, or None if they already form a star forest."""
    low = col("low")
    high = col("high")
    lowest = col("lowest")
    both_directions = array(
        struct(low.alias("node"), high.alias("other")),
        struct(high.alias("node"), low.alias("other")),
    )
    by_node = edges.select(inline(both_directions)).groupBy("node")
    nodes = by_node.agg(
        F.min("other").alias("lowest"),
        F.max("other").alias("highest"),
        F.count("*").alias("n_rows"),
    )
    # In a star forest, a node with a lower neighbour has no other neighbours.
    is_unconverged = (lowest < col("node")) & (lowest != col("highest"))
    nodes, observation = observe_metrics(nodes, n_unsettled=count_if(is_unconverged))
    keyed_edges = edges.withColumn("node", low if is_large_star else high)
    keyed_edges = salted_join(keyed_edges, nodes, ["node"], ["low", "high"])
    if not observation.get["n_unsettled"]:
        return None
    if is_large_star:
        return keyed_edges.select(least(low, lowest).alias("low"), high)
    other = when(low == lowest, high).otherwise(low)
    return keyed_edges.select(lowest.alias("low"), other.alias("high"))
