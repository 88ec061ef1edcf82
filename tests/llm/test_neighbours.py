"""The Voronoi join returns exactly the same neighbours as a brute-force search."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, size

from sirengrid.llm import neighbours
from sirengrid.llm.neighbours import VoronoiSettings, quantize, top_inner_products
from sirengrid.llm.queries import nearest_embeddings
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import assert_matches_corpus_reference, add_conflicting_columns
from tests.support import assert_same_rows

SMALL_TILES = VoronoiSettings(n_pivots=40, tile_queries=16, tile_rows=64)


def vectors(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_neighbours(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_prunes_clusters_and_splits_hot_vector(spark, monkeypatch):
    rng = random.Random(10)
    centres = [[1000 * (axis == n) for axis in range(8)] for n in range(8)]
    points = [
        [x + rng.randint(-30, 30) for x in rng.choice(centres)] for _ in range(800)
    ]
    rows = list(enumerate(points + points[:1] * 400))
    original_tiles = neighbours._tiles
    replication_ratios = []

    def record_replication_ratio(queries, routed, routes, n_queries, settings):
        replication_ratios.append(
            routed.agg(avg(size("groups"))).first()[0] / len(n_queries)
        )
        return original_tiles(queries, routed, routes, n_queries, settings)

    monkeypatch.setattr(neighbours, "_tiles", record_replication_ratio)
    result_df = top_inner_products(
        vectors(spark, rows[::5]), vectors(spark, rows), 5, SMALL_TILES
    )
    assert_same_rows(result_df, brute_force_neighbours(rows[::5], rows, 5))
    assert replication_ratios[0] < 0.4


@pytest.mark.parametrize("largest", [2, 500, 2**29])
def test_handles_ties_mixed_dimensions_zero_vectors_and_large_scores(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) // rng.randint(1, 9) for _ in range(n % 4)])
        for n in range(300)
    ]
    rows += rows[:20]
    queries = [*rows[:60:3], (1000, [1, 2, 3, 4, 5])]
    result_df = top_inner_products(
        vectors(spark, queries * 2), vectors(spark, rows), 4, SMALL_TILES
    )
    assert_same_rows(result_df, brute_force_neighbours(queries, rows, 4))


def test_excludes_invalid_rows_and_handles_fewer_than_k_candidates(spark):
    embeddings = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [1e30],
    ]
    rows = [*enumerate(embeddings), (None, [1.0])]
    df = create_small_dataframe(spark, rows, "vec_id bigint, e array<float>")
    df = df.withColumn("vector", quantize(col("e")))
    assert_same_rows(
        top_inner_products(df, df, 5), [(0, 1, 1, 32512), (1, 1, 0, 32512)]
    )
    empty_df = vectors(spark, [])
    assert top_inner_products(empty_df, df, 5).isEmpty()
    assert top_inner_products(df, empty_df, 5).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = nearest_embeddings(spark, sample_dir)
    assert_matches_corpus_reference(result_df, "nearest_embeddings", sample_dir)
