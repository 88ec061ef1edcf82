"""Training samples for tuning trials, binned, subsampled and aggregated once for all passes.

Trees split on bins rather than raw values. Points with identical bins always get the same leaf and
prediction, so they are merged into one row after their calls are subsampled. Rows are stored in
blocks of bounded size, each shared by the few trials that train on the same sample.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    col,
    floor,
    lit,
    posexplode,
    size,
)

from sirengrid.ml.clustering import SEED
from sirengrid.ml.features import WEIGHT_COL
from sirengrid.runtime import materialize

ROWS_PER_BLOCK = 32_768
# Maximum number of call count rows aggregated into one block.
COUNT_ROWS_PER_BLOCK = 1_000_000
BLOCKS_PER_TASK = 32

_CHUNK_SCHEMA = "max_bins long, shard long, arrays binary"
_BLOCK_SCHEMA = "block long, sample long, n_rows long, bins binary, held_out binary, draws array<binary>"

BinEdges = dict[int, list[np.ndarray]]


class SampleSpec(NamedTuple):
    """Parameters that determine a trial's training rows. Calls in `fold` are held out."""

    max_bins: int
    rate: float
    fold: int


@dataclass(frozen=True)
class _SampleLayout:
    """Sample specs, plus the bin edges and shard count for each `max_bins` value."""

    samples: Sequence[SampleSpec]
    n_trees: int
    edges: BinEdges
    n_shards: dict[int, int]

    def blocks_before(self, sample: int) -> int:
        return sum(self.n_shards[spec.max_bins] for spec in self.samples[:sample])


def compute_bin_edges(points: DataFrame, bin_counts: set[int]) -> BinEdges:
    """Compute call-weighted quantile edges per feature. The calendar and grid bound cardinality."""
    n_calls = aggregate(col(f"calls.{WEIGHT_COL}"), lit(0.0), lambda acc, n: acc + n)
    exploded = points.select(
        n_calls.alias("n"), posexplode("features").alias("feature", "value")
    )
    counts = (
        exploded.groupBy("feature", "value")
        .sum("n")
        .toArrow()
        .to_pandas()
        .sort_values("value")
    )
    edges = {n_bins: [] for n_bins in bin_counts}
    for _, group in counts.groupby("feature"):
        values = group["value"].to_numpy()
        weights = group["sum(n)"].to_numpy()
        midpoints = (values[1:] + values[:-1]) / 2
        quantiles = (np.cumsum(weights) - weights / 2) / weights.sum()
        for n_bins, feature_edges in edges.items():
            is_edge = (np.diff(np.floor(quantiles * n_bins)) > 0) | (
                len(values) <= n_bins
            )
            feature_edges.append(midpoints[is_edge])
    return edges


def build_sample_blocks(
    points: DataFrame,
    edges: BinEdges,
    samples: Sequence[SampleSpec],
    n_trees: int,
    n_cores: int,
) -> DataFrame:
    """Materialize the blocks of all samples, partitioned into full task waves for `n_cores`.

    Each block stores pickled arrays: `bins`, with shape (features, rows); `draws`, the sampled call
    counts and label sums per tree; and `held_out`, the same for the validation fold, plus its
    within-row sum of squared label deviations. Each task covers only a few samples, which limits
    the number of histograms it sends.
    """
    layout = _SampleLayout(samples, n_trees, edges, _count_shards(points, edges))
    n_blocks = layout.blocks_before(len(samples))
    n_tasks = min(n_cores * math.ceil(n_blocks / BLOCKS_PER_TASK / n_cores), n_blocks)
    blocks = (
        points.mapInArrow(partial(_draw_sample_chunks, layout), _CHUNK_SCHEMA)
        .repartition(sum(layout.n_shards.values()), "max_bins", "shard")
        .groupBy("max_bins", "shard")
        .applyInArrow(lambda chunks: _merged(layout, chunks), _BLOCK_SCHEMA)
    )
    partition_id = floor(col("block") * n_tasks / n_blocks).cast("int")
    return materialize(blocks.repartitionById(n_tasks, partition_id))


def _bin_features(
    points: pa.RecordBatch, edges: BinEdges
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bin count with its array of bin indices, of shape (features, points)."""
    values = np.asarray(points["features"].flatten()).reshape(len(points), -1).T
    for n_bins, feature_edges in edges.items():
        bins = np.stack(list(map(np.searchsorted, feature_edges, values)))
        yield n_bins, bins.astype(np.min_scalar_type(n_bins))


def _hash_bins(bins: np.ndarray) -> np.ndarray:
    """Hash each column of `bins`. The hash is used only for sharding, never as a merge key."""
    hashes = np.zeros(bins.shape[1], np.uint64)
    for feature_bins in bins:
        hashes = (hashes + feature_bins) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _count_shards(points: DataFrame, edges: BinEdges) -> dict[int, int]:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = {
                f"hash_{n_bins}": _hash_bins(bins)
                for n_bins, bins in _bin_features(batch, edges)
            }
            yield pa.record_batch({"n": batch["n"], **hashes})

    hash_columns = [f"hash_{n_bins}" for n_bins in edges]
    n_count_rows, *distinct_counts = (
        points.select("features", size("calls").alias("n"))
        .mapInArrow(
            hash_batches,
            ", ".join(["n int", *(f"{name} long" for name in hash_columns)]),
        )
        .agg(F.sum("n"), *map(approx_count_distinct, hash_columns))
        .first()
    )
    return {
        n_bins: math.ceil(
            max(n_distinct / ROWS_PER_BLOCK, n_count_rows / COUNT_ROWS_PER_BLOCK)
        )
        for n_bins, n_distinct in zip(edges, distinct_counts, strict=True)
    }


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless unsigned integer dtype, if there is one."""
    for dtype in (np.uint8, np.uint16, np.uint32):
        if np.array_equal(converted := values.astype(dtype), values):
            return converted
    return values


def _draw_sample_chunks(
    layout: _SampleLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Subsample calls for each tree and hash-partition the call counts into shards by bins."""
    if not (batches := list(batches)):
        return
    points = pa.concat_batches(batches)
    calls = points["calls"].flatten()
    point_idx = np.asarray(pc.list_parent_indices(points["calls"]))
    folds, labels, counts = (
        np.asarray(calls.field(name)) for name in ("fold", "label", WEIGHT_COL)
    )
    # Seed from the first point, which differs between tasks but is stable across task retries.
    task_seed = np.asarray(points["features"][0].values).view(np.uint32)

    def subsample(rate: float, tree: int) -> np.ndarray:
        return _downcast(
            np.random.default_rng([SEED, tree, *task_seed]).binomial(counts, rate)
        )

    columns = list(map(_downcast, (folds, labels, counts)))
    for rate in sorted({sample.rate for sample in layout.samples}):
        columns.append(
            np.stack([subsample(rate, tree) for tree in range(layout.n_trees)])
        )
    for n_bins, bins in _bin_features(points, layout.edges):
        shards = (_hash_bins(bins) % layout.n_shards[n_bins])[point_idx]
        order = np.argsort(shards, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            arrays = [
                bins.take(point_idx[indices], axis=1),
                *(column.take(indices, axis=-1) for column in columns),
            ]
            chunk = {
                "max_bins": n_bins,
                "shard": shards[indices[0]],
                "arrays": pickle.dumps(arrays),
            }
            yield pa.RecordBatch.from_pylist([chunk])


def _merged(layout: _SampleLayout, chunks: pa.Table) -> pa.Table:
    """Aggregate a shard's call counts by bins into one block per sample with its `max_bins`."""
    max_bins = chunks["max_bins"][0].as_py()
    shard = chunks["shard"][0].as_py()
    arrays = zip(
        *(pickle.loads(chunk.as_buffer()) for chunk in chunks["arrays"]), strict=True
    )
    bins, folds, labels, counts, *sampled = (
        np.concatenate(parts, axis=-1) for parts in arrays
    )
    order, labels = np.lexsort(bins), labels.astype(float)
    is_first = np.append(True, np.diff(bins.take(order, axis=1)).any(axis=0))
    bins, row_idx = bins.take(order[is_first], axis=1), np.empty_like(order)
    row_idx[order] = np.cumsum(is_first) - 1
    n_rows = bins.shape[1]
    n_folds = max(sample.fold for sample in layout.samples) + 1
    flat_idx = folds.astype(np.intp) * n_rows + row_idx

    def sum_by_fold(values: np.ndarray) -> np.ndarray:
        return np.bincount(flat_idx, values, n_folds * n_rows).reshape(-1, n_rows)

    def sum_other_folds(values: np.ndarray) -> Iterator[np.ndarray]:
        fold_sums = sum_by_fold(values)
        return map(_downcast, fold_sums.sum(axis=0) - fold_sums)

    def serialize_draws(weights: np.ndarray) -> list[bytes]:
        pairs = zip(
            sum_other_folds(weights), sum_other_folds(weights * labels), strict=True
        )
        return list(map(pickle.dumps, pairs))

    rates = sorted({sample.rate for sample in layout.samples})
    draws = {
        rate: list(map(serialize_draws, weights))
        for rate, weights in zip(rates, sampled, strict=True)
    }
    n_calls = sum_by_fold(counts)
    sums = sum_by_fold(counts * labels)
    sse = sum_by_fold(
        counts * (labels - sums.take(flat_idx) / n_calls.take(flat_idx)) ** 2
    ).sum(axis=1)
    blocks = [
        {
            "block": layout.blocks_before(sample_idx) + shard,
            "sample": sample_idx,
            "n_rows": n_rows,
            "bins": pickle.dumps(bins),
            "held_out": pickle.dumps(
                (_downcast(n_calls[fold]), _downcast(sums[fold]), sse[fold])
            ),
            "draws": [tree_draws[fold] for tree_draws in draws[rate]],
        }
        for sample_idx, (n_bins, rate, fold) in enumerate(layout.samples)
        if n_bins == max_bins
    ]
    return pa.Table.from_pylist(blocks)
