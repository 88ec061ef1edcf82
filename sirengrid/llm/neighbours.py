"""Exact top-k inner product search, as a nearest neighbour join over Voronoi cells.

Vectors are first lifted so that a higher inner product means a shorter distance: the data onto a
unit sphere with one more dimension, the queries onto its equator. The join then follows Lu et al.,
"Efficient processing of k nearest neighbor joins using MapReduce" (2012). Both sides are
partitioned by nearest pivot. Per-cell statistics bound the search radius of each query group, only
data within that radius is replicated to the group, and tiles of bounded size are solved locally.

Pruning is effective on clustered data. No exact method can prune uniformly distributed
high-dimensional data, where the join degrades to a blocked matrix multiplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.llm.batches import (
    Columns,
    to_list_array,
    from_list_array,
    map_groups,
    map_partitions,
    counts_to_offsets,
)
from sirengrid.llm.documents import quoted_col
from sirengrid.runtime import (
    materialize,
    observe_metrics,
    shuffle_partitions,
    create_small_dataframe,
)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62
# Added to every bound; far larger than the rounding error of a distance on the unit sphere.
TOLERANCE = 1e-6
# The number of scores that a task holds in memory at once.
SCORES_PER_CHUNK = 2**21


@dataclass(frozen=True)
class VoronoiSettings:
    """The number of pivots, and the approximate number of queries and data rows per tile."""

    n_pivots: int = 256
    tile_queries: int = 4096
    tile_rows: int = 4096


DEFAULT_VORONOI_SETTINGS = VoronoiSettings()


class _LiftedSpace(NamedTuple):
    """The lifted space: the data's dimension and maximum norm, and the pivots."""

    width: int
    radius: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if is_query:
            return np.hstack([points / np.maximum(norms, 1), 0 * norms])
        extra_coord = np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0))
        return np.hstack([points / self.radius, extra_coord])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        squared_norms = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * points @ self.pivots.T, 0))


class _Routes(NamedTuple):
    """The group of each query cell and the search radius around its pivot."""

    group_of: np.ndarray
    reach: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize to floor(scale * x); null if a scaled value is null, non-finite or beyond 2**31."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) <= 2.0**31, lit(False)))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    settings: VoronoiSettings = DEFAULT_VORONOI_SETTINGS,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Find each query's top `k` data rows by integer inner product, excluding its own id.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`. Ties go to the lower id, and a query
    with fewer than `k` candidates gets fewer rows. Rows with a null id, vector or component are
    dropped, as are vectors whose norm could overflow a score. Shorter vectors are zero-padded.
    Duplicate data rows are separate candidates; queries are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    spark = data.sparkSession
    data, stats = observe_metrics(
        _filter_valid_vectors(data, id_column, vector_column),
        n_rows=F.count("*"),
        width=F.max(size("vector")),
        square=F.max("square"),
    )
    data = materialize(data).drop("square")
    if not stats.get["n_rows"] or k < 1:
        return create_small_dataframe(spark, [], RESULT_SCHEMA)
    space = _LiftedSpace(stats.get["width"], math.sqrt(max(stats.get["square"], 1)))
    pivots = data.orderBy(xxhash64("id", "vector")).limit(settings.n_pivots).collect()
    pivots = pa.array([row.vector for row in pivots], pa.list_(pa.int64()))
    space = space._replace(pivots=np.unique(space.lift(pivots, False), axis=0))
    space_bc = spark.sparkContext.broadcast(space)

    queries = _filter_valid_vectors(queries, id_column, vector_column)
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries = materialize(_assign_cells(queries, space_bc, is_query=True))
    routes, n_queries = _plan_routes(
        queries, _assign_cells(data, space_bc, False), space, k, settings
    )
    if not n_queries:
        return create_small_dataframe(spark, [], RESULT_SCHEMA)
    route = partial(_route_data_rows, space_bc, routes)
    routed = map_partitions(
        data, route, "id bigint, vector array<bigint>, groups array<int>"
    )
    tiles = _tiles(queries, materialize(routed), routes, n_queries, settings)

    compute_top_k = partial(_compute_tile_top_k, space.width, k)
    schema = "query_id bigint, vec_id bigint, score bigint"
    tile_keys = ["group", "query_block", "data_block"]
    candidates = map_groups(
        tiles, tile_keys, compute_top_k, schema, shuffle_partitions(spark)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    record = struct(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector_column).cast("array<bigint>").alias("vector"),
    )
    vectors = with_columns_once(rows.select(inline(array(record))), square=squared_norm)
    return vectors.filter(col("id").isNotNull() & (col("square") <= MAX_SQUARED_NORM))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`, beyond which all data is zero."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _assign_cells(rows: DataFrame, shared: Broadcast, is_query: bool) -> DataFrame:
    """Add each row's `cell` and its `distance` from the cell's pivot."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        space = shared.value
        for batch in batches:
            distances = space.to_pivots(space.lift(batch["vector"], is_query))
            yield batch["id"], batch["vector"], distances.argmin(axis=1), distances.min(
                axis=1
            )

    schema = "id bigint, vector array<bigint>, cell int, distance double"
    return map_partitions(rows, assign, schema)


def _plan_routes(
    queries: DataFrame,
    data: DataFrame,
    space: _LiftedSpace,
    k: int,
    settings: VoronoiSettings,
) -> tuple[_Routes, list[int]]:
    """Bound each query cell's search radius from cell statistics, and pack small cells into groups.

    A query within `radius` of its pivot has k neighbours within `radius` plus the distance from the
    pivot to its (k + 1)th nearest id. That distance is bounded using the rows closest to each
    cell's pivot. Also returns the number of queries in each group.
    """
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    closest_rows = data.withColumn("place", distance_rank).filter(col("place") <= k + 1)
    closest_rows = {
        row.id: row for row in closest_rows.select("id", "cell", "distance").collect()
    }
    _, cells, distances = map(np.array, zip(*closest_rows.values(), strict=True))
    upper_bounds = np.sort(space.to_pivots(space.pivots)[:, cells] + distances, axis=1)

    n_pivots, n_queries = len(space.pivots), []
    routes = _Routes(np.full(n_pivots, -1), np.full(n_pivots, -np.inf))
    cell_stats = queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    # Pack cells in order along the pivots' principal axis to keep neighbouring cells together.
    axis = np.linalg.svd(space.pivots - space.pivots.mean(axis=0), full_matrices=False)[
        2
    ][0]
    for cell, count, radius in sorted(
        cell_stats, key=lambda row: space.pivots[row.cell] @ axis
    ):
        if not n_queries or n_queries[-1] + count > settings.tile_queries:
            n_queries.append(0)
        n_queries[-1] += count
        routes.group_of[cell] = len(n_queries) - 1
        knn_bound = upper_bounds[cell, k] if len(cells) > k else np.inf
        routes.reach[cell] = 2 * radius + knn_bound + TOLERANCE
    return routes, n_queries


def _route_data_rows(
    shared: Broadcast, routes: _Routes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each data row, list the query groups whose search radius covers it."""
    space = shared.value
    cells_by_group = routes.group_of[:, None] == np.arange(routes.group_of.max() + 1)
    for batch in batches:
        in_radius = space.to_pivots(space.lift(batch["vector"], False)) <= routes.reach
        group_mask = in_radius @ cells_by_group
        groups = to_list_array(
            np.nonzero(group_mask)[1], counts_to_offsets(group_mask.sum(axis=1))
        )
        yield batch["id"], batch["vector"], groups


def _tiles(
    queries: DataFrame,
    routed: DataFrame,
    routes: _Routes,
    n_queries: list[int],
    settings: VoronoiSettings,
) -> DataFrame:
    """Split both sides of every group into blocks to spread skewed cells across tasks."""
    data = routed.select("id", "vector", explode("groups").alias("group"))
    n_rows = dict(data.groupBy("group").count().collect())
    group = col("group")
    n_blocks = {
        "query_block": [
            math.ceil(count / settings.tile_queries) for count in n_queries
        ],
        "data_block": [
            math.ceil(n_rows[n] / settings.tile_rows) for n in range(len(n_queries))
        ],
    }

    def salt_and_replicate(
        rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        block_id = pmod(F.hash("id"), lit(n_blocks[block_col])[group])
        other_block_ids = sequence(lit(0), lit(n_blocks[other_block_col])[group] - 1)
        rows = rows.withColumns(
            {block_col: block_id, "is_query": lit(block_col == "query_block")}
        )
        return rows.withColumn(other_block_col, explode(other_block_ids))

    query_group = lit(routes.group_of.tolist())[col("cell")]
    queries = queries.select("id", "vector", query_group.alias("group"))
    return salt_and_replicate(queries, "query_block", "data_block").unionByName(
        salt_and_replicate(data, "data_block", "query_block")
    )


def _compute_tile_top_k(
    width: int, k: int, tile: pa.Table
) -> Iterator[tuple[int, int, int]]:
    """Yield the top `k` data rows for each query in a tile, using exact arithmetic."""
    tile = tile.sort_by("id")
    ids = np.asarray(tile["id"])
    is_query = np.asarray(tile["is_query"])
    vectors = _to_matrix(tile["vector"], width)
    # Doubles multiply far faster than integers, and are exact up to 2**53.
    if width * float(np.abs(vectors).max(initial=0)) ** 2 < 2**53:
        vectors = vectors.astype(float)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    chunk_size = max(1, SCORES_PER_CHUNK // max(len(data), 1))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        for query_id, scores in zip(
            query_ids[chunk], queries[chunk] @ data.T, strict=True
        ):
            candidates = np.flatnonzero(data_ids != query_id)
            if len(candidates) > k:
                candidates = candidates[
                    scores[candidates] >= np.partition(scores[candidates], -k)[-k]
                ]
            for row in candidates[np.argsort(-scores[candidates], kind="stable")[:k]]:
                yield query_id, data_ids[row], int(scores[row])
