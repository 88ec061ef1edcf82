"""Latent semantic analysis of passages using a distributed randomized SVD of their TF-IDF matrix.

The matrix has one row per passage and is never materialized. Each task multiplies its rows by a
random test matrix and then by their transpose. Only these products, whose size is fixed by the
vocabulary, are summed. The right singular vectors are recovered from the sum by the Nystrom method
(Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sirengrid.llm.batches import (
    Columns,
    slice_batches,
    map_groups,
    map_partitions,
    counts_to_offsets,
    concat_ranges,
)
from sirengrid.llm.words import Words, split_words
from sirengrid.runtime import map_concurrently

# A passage is two consecutive blocks of words, so passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

# Words are hashed into slots, a subset of which form the vocabulary. Slot 0 and term 0 are padding.
SLOT_BITS = 20
MAX_TERMS = 2**16 - 1

_CHUNK_SIZE = 2**11
_SLICE_BYTES = 2**20
_CACHED_ROWS = 512


class Passages(NamedTuple):
    """Word slots grouped into `blocks`. Each passage starts at block `first` and word `start`."""

    blocks: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray


class LatentSpace(NamedTuple):
    """The term index and IDF of each slot, and the IDF-weighted latent vector of each term."""

    term_of: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Return the latent vector of each passage."""
        block_vectors = _sum_rows(self.vectors, self.term_of.take(passages.blocks))
        return block_vectors[passages.first] + block_vectors[passages.first + 1]


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its slot."""
    return np.maximum((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32), 1)


def split_passages(words: Words) -> Passages:
    """Split each text into overlapping passages covering all its words; the last may be shorter."""
    counts = words.counts
    n_blocks = np.maximum(-(-counts // BLOCK_WORDS), 2) * (counts > 0)
    block_offsets = counts_to_offsets(n_blocks)
    n_passages = np.maximum(n_blocks - 1, 0)
    slots = np.zeros(block_offsets[-1] * BLOCK_WORDS, np.int32)
    slots[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, counts)] = hashes_to_slots(
        words.hashes
    )
    first_blocks = concat_ranges(block_offsets[:-1], n_passages)
    text_indices = np.repeat(np.arange(len(counts)), n_passages)
    word_offsets = (first_blocks - block_offsets[text_indices]) * BLOCK_WORDS
    return Passages(
        slots.reshape(-1, BLOCK_WORDS), first_blocks, text_indices, word_offsets
    )


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int = 128,
    corpus_terms: int = 2**13,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit a latent space to all `text` passages of both DataFrames, weighting the two equally.

    Equal weighting stops a large corpus from dominating a small query set. The vocabulary is the
    query words plus the `corpus_terms` most frequent other words, capped at 65,535 terms. Counting
    takes one pass over the inputs, the SVD another, and each power iteration one more.
    """
    spark = corpus.sparkSession
    inputs = (corpus, queries)
    frequencies = map_concurrently(spark, _count_block_frequencies, inputs)
    slot_to_term, idf, weights = _build_vocabulary(*frequencies, corpus_terms)
    product = np.random.default_rng(0).standard_normal(
        (len(weights), rank + rank // 8), np.float32
    )
    for _ in range(1 + power_iterations):
        test_matrix = _left_singular_vectors(product)
        trial = spark.sparkContext.broadcast(
            LatentSpace(slot_to_term, idf, weights * test_matrix)
        )
        gram_products = map_concurrently(
            spark, partial(_gram_product, trial, test_matrix.shape), inputs
        )
        product = weights * sum(
            part / (np.vdot(weights * test_matrix, part) or 1) for part in gram_products
        )
    return LatentSpace(
        slot_to_term, idf, weights * nystrom(test_matrix, product)[:, :rank]
    )


def nystrom(test_matrix: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Return A's leading right singular vectors as columns, given `product` = A'A `test_matrix`."""
    return _left_singular_vectors(product @ _inverse_root(test_matrix.T @ product))


def _left_singular_vectors(tall_matrix: np.ndarray) -> np.ndarray:
    return tall_matrix @ _inverse_root(tall_matrix.T @ tall_matrix)


def _inverse_root(gram: np.ndarray) -> np.ndarray:
    """Return the eigenvectors divided by the square roots of their eigenvalues.

    Columns are sorted by descending eigenvalue, and those with near-zero eigenvalues are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return (eigenvectors[:, indices] / np.sqrt(eigenvalues[indices])).astype(np.float32)


def _build_vocabulary(
    corpus_freq: np.ndarray, query_freq: np.ndarray, corpus_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slot-to-term mapping, the IDF per slot and a column vector of the IDF per term."""
    total_freq = corpus_freq + query_freq
    idf = np.log1p((total_freq[0] - total_freq + 0.5) / (total_freq + 0.5))
    query_freq[0] = total_freq[0] = idf[0] = 0
    n_terms = min(
        np.count_nonzero(query_freq) + corpus_terms, np.count_nonzero(total_freq)
    )
    slots = np.concatenate(
        ([0], np.lexsort((-total_freq, query_freq == 0))[:n_terms][:MAX_TERMS])
    )
    slot_to_term = np.zeros(2**SLOT_BITS, np.uint16)
    slot_to_term[slots] = np.arange(len(slots))
    return slot_to_term, idf, idf[slots, None]


def _sum_over_texts(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, Passages], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate the passages of all texts into an array that `accumulate` updates in place.

    Each task returns a full-size array, so the input is coalesced to limit the number of tasks.
    The partial results are summed on the executors, chunk by chunk.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for batch in slice_batches(batches, _SLICE_BYTES):
            accumulate(totals, split_passages(split_words(batch["text"])))
        flat = totals.astype(np.float32).ravel()
        starts = range(0, totals.size, _CHUNK_SIZE)
        yield list(starts), [
            flat[start : start + _CHUNK_SIZE].tobytes() for start in starts
        ]

    def sum_chunks(chunks: pa.Table) -> Iterator[tuple[int, bytes]]:
        parts = [
            np.frombuffer(part, np.float32) for part in chunks["values"].to_pylist()
        ]
        total = np.sum(parts, axis=0, dtype=float)
        yield chunks["start"][0].as_py(), total.astype(np.float32).tobytes()

    schema = "start int, values binary"
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partial_sums = map_partitions(
        texts.select("text").coalesce(2 * parallelism), sum_partition, schema
    )
    totals = np.zeros(shape, np.float32)
    for start, values in map_groups(
        partial_sums, ["start"], sum_chunks, schema
    ).collect():
        totals.ravel()[start : start + _CHUNK_SIZE] = np.frombuffer(values, np.float32)
    return totals


def _count_block_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the blocks that contain each slot. Slot 0 holds the total number of blocks."""

    def update_counts(counts: np.ndarray, passages: Passages) -> None:
        blocks = np.sort(passages.blocks)
        np.add.at(counts, blocks[np.diff(blocks, prepend=0) > 0], 1.0)
        counts[0] += len(blocks)

    return _sum_over_texts(texts, update_counts, (2**SLOT_BITS,))


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `matrix[indices].sum(axis=1)` without allocating the large intermediate array."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _CACHED_ROWS):
        chunk = sums[start : start + _CACHED_ROWS]
        for rows in indices[start : start + _CACHED_ROWS].T:
            chunk += matrix.take(rows, axis=0)
    return sums


def _add_by_term(
    totals: np.ndarray, terms: np.ndarray, block_vectors: np.ndarray
) -> None:
    """Add each block's vector to the total of each of its terms. The last vector must be zero."""
    counts = np.bincount(terms.ravel())
    unique_terms = np.flatnonzero(counts)
    row_offsets = counts_to_offsets(-(-counts[unique_terms] // BLOCK_WORDS))
    block_indices = np.full(row_offsets[-1] * BLOCK_WORDS, len(block_vectors) - 1)
    blocks_by_term = np.argsort(terms, axis=None, kind="stable") // BLOCK_WORDS
    block_indices[
        concat_ranges(row_offsets[:-1] * BLOCK_WORDS, counts[unique_terms])
    ] = blocks_by_term
    sums = _sum_rows(block_vectors, block_indices.reshape(-1, BLOCK_WORDS))
    totals[unique_terms] += sums[row_offsets[:-1]]
    for i in np.flatnonzero(np.diff(row_offsets) > 1).tolist():
        totals[unique_terms[i]] += sums[row_offsets[i] + 1 : row_offsets[i + 1]].sum(
            axis=0
        )


def _gram_product(
    trial: Broadcast, shape: tuple[int, int], texts: DataFrame
) -> np.ndarray:
    """Multiply C'C by the trial space's vectors, where C is the passage-term count matrix."""

    def accumulate_product(totals: np.ndarray, passages: Passages) -> None:
        projected = trial.value.project(passages)
        block_vectors = np.zeros(
            (len(passages.blocks) + 1, totals.shape[1]), np.float32
        )
        block_vectors[passages.first] = projected
        block_vectors[passages.first + 1] += projected
        _add_by_term(totals, trial.value.term_of.take(passages.blocks), block_vectors)

    return _sum_over_texts(texts, accumulate_product, shape)
