"""Train gradient-boosted trees for many hyperparameter settings and folds in shared passes.

MLlib makes one pass per level, per tree, per fit, so a full grid search takes tens of thousands.
Here one pass grows a level for all fits at once. Each task computes the split histograms of its
blocks, the executors merge them and select the best splits, and only those splits are collected to
the driver. The trees follow MLlib's rules for squared loss, so a trial reflects the final model.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, IntegerType, StructType

from sirengrid.ml.model import N_TREES, STEP_SIZE, TreeSettings
from sirengrid.ml.samples import (
    BinEdges,
    SampleSpec,
    compute_bin_edges,
    build_sample_blocks,
)
from sirengrid.runtime import materialize, ship_library, spare_loaded_libraries

# Number of trials whose histograms are shuffled and reduced together as one bundle.
TRIALS_PER_GROUP = 8
HISTOGRAM_MERGE_BATCH_SIZE = 8
# Maximum number of bin combinations per node in one joint histogram.
MAX_JOINT_CELLS = 2048

_MESSAGE_SCHEMA = StructType().add("bundle", IntegerType()).add("arrays", BinaryType())

LEAF = -1
# Gains within this tolerance of each other tie (the first wins); gains this close to 0 count as 0.
ROUNDING_TOLERANCE = 1e-9


class Trial(NamedTuple):
    """A single fit, defined by its hyperparameters and its held-out fold."""

    settings: TreeSettings
    fold: int

    @property
    def sample(self) -> SampleSpec:
        """The specification of this trial's training sample."""
        return SampleSpec(
            self.settings.max_bins, self.settings.subsampling_rate, self.fold
        )


@dataclass(frozen=True)
class _TrialTrees:
    """The in-progress tree of each trial. Node 1 is the root; node n has children 2n and 2n + 1.

    A row goes left if its bin for the node's `feature` is at most the node's `last_left_bin`.
    For each sample, `columns` maps the prediction columns of its blocks to trial indices.
    """

    trials: Sequence[Trial]
    columns: Sequence[dict[str, int]]
    edges: BinEdges
    number: int
    feature: np.ndarray
    last_left_bin: np.ndarray

    @property
    def level(self) -> int:
        return self.feature.shape[1].bit_length() - 1

    @property
    def cells(self) -> tuple[int, int]:
        """The shape of one node's histogram: (number of features, number of bins)."""
        return len(self.edges[max(self.edges)]), max(self.edges)

    @cached_property
    def is_open(self) -> np.ndarray:
        """A per-trial mask of the deepest-level nodes that exist and can be split."""
        has_parent = self.feature[:, 2**self.level // 2 :].repeat(2, axis=1) != LEAF
        can_grow = np.array(
            [[trial.settings.max_depth > self.level] for trial in self.trials]
        )
        return can_grow & has_parent if self.level else can_grow

    def route(self, trial: int, split_bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
        """Return each row's node offset within the deepest level. Rows in a leaf always go left.

        Node membership is stored as a bitmap, so `split_bitmaps` can split 64 rows at a time.
        """
        feature = self.feature[trial]
        last_left_bin = self.last_left_bin[trial]
        nodes = np.ones(1, np.intp)
        members = ~np.zeros_like(split_bitmaps[0, :1])
        offsets = np.zeros(n_rows, np.min_scalar_type(2**self.level))
        for level in range(1, self.level + 1):
            is_split = feature[nodes] != LEAF
            nodes = nodes[is_split]
            members = members[is_split]
            right = members & split_bitmaps[feature[nodes], last_left_bin[nodes]]
            offsets *= 2
            offsets += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=n_rows
            )
            if level < self.level:
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
                members = np.concatenate([members ^ right, right])
        return offsets


def compute_holdout_rmse(
    points: DataFrame, trials: Sequence[Trial], n_cores: int
) -> dict[Trial, float]:
    """Train every trial and return its RMSE on its held-out fold.

    `points` must be materialized, with a `features` array and a `calls` array of (`fold`, `label`,
    `n_calls`). Each tree samples a point's calls binomially, equivalent to sampling single calls.
    """
    spark = points.sparkSession
    ship_library(spark)
    samples = sorted({trial.sample for trial in trials})
    edges = compute_bin_edges(points, {sample.max_bins for sample in samples})
    # Each trial in a block has its own prediction column, so a pass can prune finished trials.
    columns = [{} for _ in samples]
    for trial_index, trial in enumerate(trials):
        sample_cols = columns[samples.index(trial.sample)]
        sample_cols[f"predictions_{len(sample_cols)}"] = trial_index
    blocks = build_sample_blocks(points, edges, samples, N_TREES, n_cores)
    blocks = blocks.withColumns(
        {name: lit(b"") for sample_cols in columns for name in sample_cols}
    )

    for tree_index in range(N_TREES):
        no_splits = np.full((len(trials), 1), LEAF, np.int16)
        trees = _TrialTrees(trials, columns, edges, tree_index, no_splits, no_splits)
        values = np.zeros((len(trials), 2))
        sampled = (
            blocks.withColumn("drawn", col("draws")[0])
            .drop("draws", "held_out")
            .persist()
        )
        try:
            while trees.level == 0 or trees.is_open.any():
                trees, values = _grow_level(sampled, trees, values, n_cores)
        finally:
            sampled.unpersist()
        # The first tree fits the labels; later trees fit the gradient, which is twice the residual.
        leaf_updates = values[:, 2**trees.level :] * (
            2 * STEP_SIZE if tree_index else 1
        )
        with _broadcast_trees(spark, (trees, leaf_updates)) as shared:
            blocks = blocks.withColumn("draws", F.slice("draws", 2, N_TREES))
            blocks = materialize(
                blocks.mapInArrow(partial(_update_predictions, shared), blocks.schema)
            )

    errors = (
        blocks.mapInArrow(
            partial(_sum_squared_errors, columns), "trial long, total double, n double"
        )
        .groupBy("trial")
        .sum("total", "n")
        .collect()
    )
    return {
        trials[trial_index]: math.sqrt(total / n) for trial_index, total, n in errors
    }


@contextmanager
def _broadcast_trees(spark: SparkSession, trees: object) -> Iterator[Broadcast]:
    """Broadcast the trees for one pass. Their size depends only on the trials and their depth.

    Captured in a closure, they would be part of the plan, which Catalyst often copies and compares.
    """
    shared = spark.sparkContext.broadcast(trees)
    try:
        yield shared
    finally:
        shared.destroy()


def _grow_level(
    blocks: DataFrame, trees: _TrialTrees, values: np.ndarray, n_cores: int
) -> tuple[_TrialTrees, np.ndarray]:
    """Grow the trees by one level in a single pass; return them with each node's mean residual."""
    is_active = _nodes_to_evaluate(trees).any(axis=1)
    active_cols = {
        name for cols in trees.columns for name in cols if is_active[cols[name]]
    }
    n_reducers = min(n_cores, math.ceil(len(trees.trials) / TRIALS_PER_GROUP))
    with _broadcast_trees(blocks.sparkSession, trees) as shared:
        best_splits = (
            blocks.select("sample", "n_rows", "bins", "drawn", *sorted(active_cols))
            .mapInArrow(partial(_compute_histograms, shared), _MESSAGE_SCHEMA)
            .repartitionById(n_reducers, "bundle")
            .mapInArrow(partial(_reduce_to_splits, shared), _MESSAGE_SCHEMA)
            .collect()
        )
    feature, last_left_bin = (
        np.hstack([table, np.full_like(table, LEAF)])
        for table in (trees.feature, trees.last_left_bin)
    )
    # Propagate leaf means downward so the deepest level has a value for every row.
    values = np.hstack([values, values[:, 2**trees.level :].repeat(2, axis=1)])
    for _, payload in best_splits:
        trial, node, *split_info = pickle.loads(payload)
        (
            feature[trial, node],
            last_left_bin[trial, node],
            mean,
            left_mean,
            right_mean,
        ) = split_info
        values[trial, 2 * node] = np.where(
            feature[trial, node] == LEAF, mean, left_mean
        )
        values[trial, 2 * node + 1] = right_mean
    return replace(trees, feature=feature, last_left_bin=last_left_bin), values


def _deserialize_blocks(
    batch: pa.RecordBatch, columns: Sequence[dict[str, int]], *array_cols: str
) -> Iterator[tuple]:
    """Yield each block's per-trial predictions (initially 0) and its unpickled `array_cols`."""
    metadata = zip(
        batch["sample"].to_pylist(), batch["n_rows"].to_pylist(), strict=True
    )
    for i, (sample, n_rows) in enumerate(metadata):
        predictions = {}
        for name, trial in columns[sample].items():
            if name in batch.schema.names:
                buffer = batch[name][i].as_buffer()
                predictions[trial] = (
                    np.frombuffer(buffer) if len(buffer) else np.zeros(n_rows)
                )
        yield predictions, *(
            pickle.loads(batch[name][i].as_buffer()) for name in array_cols
        )


def _build_split_bitmaps(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """For each feature and bin, build a bitmap of the rows that fall in a higher bin."""
    split_bitmaps = np.zeros(
        (len(bins), n_bins, math.ceil(bins.shape[1] / 64)), np.uint64
    )
    for bitmaps, bin_ids in zip(split_bitmaps.view(np.uint8), bins, strict=True):
        packed = np.packbits(
            bin_ids > np.arange(bin_ids.max(), dtype=bin_ids.dtype)[:, None], axis=1
        )
        bitmaps[: len(packed), : packed.shape[1]] = packed
    return split_bitmaps


def _nodes_to_evaluate(trees: _TrialTrees) -> np.ndarray:
    """Return a mask of splittable nodes and all roots, as even an unsplit tree needs its mean."""
    return trees.is_open | (trees.level == 0)


def _serialize_messages(arrays_by_bundle: dict[int, tuple]) -> pa.RecordBatch:
    bundles = list(arrays_by_bundle)
    arrays = list(map(pickle.dumps, arrays_by_bundle.values()))
    columns = [pa.array(bundles, pa.int32()), pa.array(arrays, pa.binary())]
    spare_loaded_libraries()
    return pa.record_batch(columns, _MESSAGE_SCHEMA.names)


class _Histogram:
    """Call counts (real part) and residual sums (imaginary part) for one trial's nodes.

    Accumulating rows into a table is the expensive step. When there are few nodes, each table is
    therefore a joint histogram of several features, marginalized to each feature at the end.
    """

    def __init__(self, edges: list[np.ndarray], n_nodes: int, n_rows: int) -> None:
        max_cells = min(MAX_JOINT_CELLS, n_rows // n_nodes)
        groups = []
        for feature in sorted(
            range(len(edges)), key=lambda feature: -len(edges[feature])
        ):
            size = len(edges[feature]) + 1
            group = next(
                (g for g in groups if math.prod(g.values()) * size <= max_cells), None
            )
            if group is None:
                groups.append(group := {})
            group[feature] = size
        # Rows already in a leaf accumulate in a dummy last node.
        self.tables = {
            tuple(group.items()): np.zeros((n_nodes + 1, *group.values()), complex)
            for group in groups
        }

    def add(
        self,
        nodes: np.ndarray,
        joint_indices: Callable,
        stats: np.ndarray,
        rows: np.ndarray | slice,
    ) -> None:
        nodes, stats = nodes[rows], stats[rows]
        for group, table in self.tables.items():
            np.add.at(
                table.reshape(-1),
                nodes * table[0].size + joint_indices(group)[rows],
                stats,
            )

    def by_cell(self, n_features: int, n_bins: int) -> np.ndarray:
        n_nodes = len(next(iter(self.tables.values()))) - 1
        cells = np.zeros((n_nodes, n_features, n_bins), complex)
        for group, table in self.tables.items():
            for axis, (feature, size) in enumerate(group, start=1):
                cells[:, feature, :size] = np.einsum(
                    table[:-1], range(table.ndim), [0, axis]
                )
        return cells.ravel()


def _joint_bin_indices(
    bins: np.ndarray, group: tuple[tuple[int, int], ...]
) -> np.ndarray:
    """Return each row's flat index in a joint histogram over (feature, bin count) pairs."""
    indices = np.zeros(bins.shape[1], np.uint32)
    for feature, size in group:
        indices *= size
        indices += bins[feature]
    return indices.astype(np.intp)


def _compute_histograms(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the call count and residual sum per non-empty (trial, node, feature, bin) cell."""
    trees, histograms = shared.value, {}
    is_open, (n_features, n_bins) = _nodes_to_evaluate(trees), trees.cells
    n_open = is_open.sum(axis=1)
    node_indices = np.where(is_open, is_open.cumsum(axis=1) - 1, n_open[:, None])
    blocks = (
        block
        for batch in batches
        for block in _deserialize_blocks(batch, trees.columns, "bins", "drawn")
    )
    for predictions, bins, sampled in blocks:
        if not (active_trials := [trial for trial in predictions if n_open[trial]]):
            continue
        split_bitmaps = _build_split_bitmaps(bins, n_bins)
        joint_indices = cache(partial(_joint_bin_indices, bins))
        weights, label_sums = np.array(sampled, float)
        n_rows = len(weights)
        stats = weights.astype(complex)
        for trial in active_trials:
            if trial not in histograms:
                edges = trees.edges[trees.trials[trial].settings.max_bins]
                histograms[trial] = _Histogram(edges, n_open[trial], n_rows)
            nodes = node_indices[trial].take(trees.route(trial, split_bitmaps, n_rows))
            is_active = nodes < n_open[trial]
            rows = (
                np.flatnonzero(is_active)
                if 2 * np.count_nonzero(is_active) < n_rows
                else slice(None)
            )
            np.subtract(label_sums, weights * predictions[trial], out=stats.imag)
            histograms[trial].add(nodes, joint_indices, stats, rows)

    by_bundle = defaultdict(list)
    for trial, histogram in histograms.items():
        totals = histogram.by_cell(n_features, n_bins)
        cells, bundle = np.flatnonzero(totals.real > 0), trial // TRIALS_PER_GROUP
        offset = n_features * n_bins * n_open[bundle * TRIALS_PER_GROUP : trial].sum()
        by_bundle[bundle].append(
            (np.int32(cells + offset), totals.real[cells], totals.imag[cells])
        )
    yield _serialize_messages(
        {bundle: _concat_arrays(parts) for bundle, parts in by_bundle.items()}
    )


def _concat_arrays(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _merge_histograms(histograms: list[tuple]) -> tuple[np.ndarray, ...]:
    cells, *stats = _concat_arrays(histograms)
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[starts]], *(
        np.add.reduceat(stat[order], starts) for stat in stats
    )


def _reduce_to_splits(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' partial histograms in small batches and select each bundle's best splits."""
    trees, pending = shared.value, defaultdict(list)
    for batch in batches:
        for bundle, arrays in zip(
            batch["bundle"].to_pylist(), batch["arrays"], strict=True
        ):
            pending[bundle].append(pickle.loads(arrays.as_buffer()))
            if len(pending[bundle]) > HISTOGRAM_MERGE_BATCH_SIZE:
                pending[bundle] = [_merge_histograms(pending[bundle])]
    yield _serialize_messages(
        {
            b: _find_best_splits(trees, b, *_merge_histograms(parts))
            for b, parts in pending.items()
        }
    )


def _find_best_splits(
    trees: _TrialTrees,
    bundle: int,
    cells: np.ndarray,
    n_calls: np.ndarray,
    residuals: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return (trial, node, feature, bin, mean, left mean, right mean) for each node in a bundle."""
    n_features, n_bins = trees.cells
    node_index, cell_in_node = np.divmod(cells, n_features * n_bins)
    starts = np.flatnonzero(np.diff(node_index, prepend=-1))
    sizes = np.diff(starts, append=len(cells))
    first_trial = bundle * TRIALS_PER_GROUP
    trial, node = np.nonzero(
        _nodes_to_evaluate(trees)[first_trial : first_trial + TRIALS_PER_GROUP]
    )
    trial = trial[node_index[starts]] + first_trial
    node = node[node_index[starts]] + 2**trees.level
    limits = [(s.min_instances, s.min_info_gain, s.max_depth) for s, _ in trees.trials]
    min_calls, min_gain, max_depth = np.array(limits)[trial].T

    # Each feature covers all calls in its node, so mean-centred cumulative sums return to zero.
    n = np.add.reduceat(n_calls, starts) / n_features
    mean = np.add.reduceat(residuals, starts) / n_features / n
    centred_sums = np.cumsum(residuals - n_calls * mean.repeat(sizes))
    n_preceding = n_features * (np.cumsum(n) - n).repeat(sizes)
    n_left = np.cumsum(n_calls) - n_preceding - cell_in_node // n_bins * n.repeat(sizes)
    n_right = n.repeat(sizes) - n_left
    has_min_calls = np.minimum(n_left, n_right) >= min_calls.repeat(sizes)
    # Variance reduction from splitting after each cell.
    gains = has_min_calls * centred_sums**2 / np.maximum(n_left * n_right, 1)
    max_gains = np.maximum.reduceat(gains, starts)
    candidates = np.flatnonzero(
        gains >= max_gains.repeat(sizes) * (1 - ROUNDING_TOLERANCE)
    )
    best = candidates[np.searchsorted(candidates, starts)]

    gain = max_gains * (4 if trees.number else 1)
    is_split = (
        (gain >= min_gain) & (gain > ROUNDING_TOLERANCE) & (max_depth > trees.level)
    )
    feature, last_left_bin = np.divmod(cell_in_node[best], n_bins)
    left_mean = mean + centred_sums[best] / n_left[best]
    right_mean = mean - centred_sums[best] / np.maximum(n_right[best], 1)
    return (
        trial,
        node,
        np.where(is_split, feature, LEAF),
        last_left_bin,
        mean,
        left_mean,
        right_mean,
    )


def _update_predictions(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees, leaf_updates = shared.value
    for batch in batches:
        for i, (predictions, bins) in enumerate(
            _deserialize_blocks(batch, trees.columns, "bins")
        ):
            block = batch.slice(i, 1)
            split_bitmaps = _build_split_bitmaps(bins, trees.cells[1])
            for name, trial in trees.columns[block["sample"][0].as_py()].items():
                leaves = trees.route(trial, split_bitmaps, bins.shape[1])
                updated = (
                    predictions[trial] + leaf_updates[trial].take(leaves)
                ).tobytes()
                field_index = block.schema.get_field_index(name)
                block = block.set_column(
                    field_index, block.schema.field(name), pa.array([updated])
                )
            yield block


def _sum_squared_errors(
    columns: Sequence[dict[str, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of squared errors and the count of held-out calls for each block and trial."""
    for batch in batches:
        for predictions, (n_calls, label_sums, within_sse) in _deserialize_blocks(
            batch, columns, "held_out"
        ):
            means = label_sums / np.maximum(n_calls, 1)
            totals = [
                within_sse + np.sum(n_calls * (means - pred) ** 2)
                for pred in predictions.values()
            ]
            counts = [n_calls.sum(dtype=float)] * len(totals)
            yield pa.record_batch(
                {"trial": list(predictions), "total": totals, "n": counts}
            )
