import random
from itertools import product

import pytest

from sirengrid.functions.grid import Grid
from sirengrid.operators.components import label_connected_regions, build_star_forest
from sirengrid.runtime import create_small_dataframe
from tests.support import assert_same_rows

SIDE = 60
GRID = Grid(west=0, east=SIDE, south=0, north=SIDE, cell_size=1)
ALL_CELLS = list(product(range(SIDE), repeat=2))

SHAPES = {
    "serpentine": [
        (x, y) for x, y in ALL_CELLS if y % 2 == 0 or x == (y % 4 == 1) * (SIDE - 1)
    ],
    "scattered": random.Random(5).sample(ALL_CELLS, 1400),
    "consecutive ids across the edge": [(3, SIDE - 1), (4, 0)],
    "nothing": [],
}


def flood_fill(cells):
    region_by_cell = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            x, y = cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = start
                frontier += product((x - 1, x, x + 1), (y - 1, y, y + 1))
    return [
        (x * SIDE + y, x0 * SIDE + y0) for (x, y), (x0, y0) in region_by_cell.items()
    ]


@pytest.mark.parametrize("shape", SHAPES)
def test_connected_regions_match_flood_fill(spark, shape):
    cells_df = create_small_dataframe(
        spark, [(x * SIDE + y,) for x, y in SHAPES[shape]], "cell_id int"
    )
    assert_same_rows(
        label_connected_regions(cells_df, GRID), flood_fill(set(SHAPES[shape]))
    )


def test_star_forest_handles_hub_and_long_chain_with_extreme_ids(spark):
    max_id = 2**63 - 1
    hub_edges = [(n, max_id) for n in range(1000, 1500)]
    chain_edges = [(n, n + 1) for n in range(-40, 40)]
    forest_df = build_star_forest(
        create_small_dataframe(
            spark, hub_edges + chain_edges, "low bigint, high bigint"
        )
    )
    expected = [(1000, n) for n in [*range(1001, 1500), max_id]] + [
        (-40, n) for n in range(-39, 41)
    ]
    assert_same_rows(forest_df, expected)
