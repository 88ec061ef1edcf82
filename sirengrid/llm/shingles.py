"""Word shingle sets and their MinHash signatures."""

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sirengrid.llm.batches import counts_to_offsets, concat_ranges
from sirengrid.llm.words import GOLDEN_RATIO_64, mix64, spaced_words


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes, with text n at `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Build the set of hashed `size`-word shingles for each text.

    A text with fewer than `size` words produces one shingle, or none if it has no words.
    """
    words = spaced_words(texts)
    n_words = words.counts
    # Zero-pad each text so that short texts still form a full shingle.
    starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    rolling_hashes = padded[:-size].copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - size]

    counts = np.maximum(n_words - size + 1, n_words > 0)
    values = mix64(rolling_hashes[concat_ranges(starts, counts)]).view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_mask = np.ones(len(values), bool)
    distinct_mask[1:] = values[1:] != values[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(values[distinct_mask], counts_to_offsets(distinct_mask)[offsets])


def compute_signatures(shingle_sets: ShingleSets, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row per non-empty set, using `n_hashes` permutations.

    Values keep all 64 bits to avoid collisions between unrelated documents, even in large corpora.
    """
    starts = shingle_sets.offsets[:-1][np.diff(shingle_sets.offsets) > 0]
    signatures = np.empty((n_hashes, len(starts)), np.uint64)
    values = shingle_sets.values.view(np.uint64)
    permuted = np.empty_like(values)
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    for hash_index, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[hash_index])
    return signatures.T


def compute_min_collisions(
    n_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the number of matching signature positions to require of a pair (at least 1).

    This is the highest threshold that a pair with the given `similarity` misses with probability
    at most `false_negative_rate`.
    """
    binomial_pmf = (
        math.comb(n_hashes, n) * similarity**n * (1 - similarity) ** (n_hashes - n)
        for n in range(n_hashes + 1)
    )
    return max(1, sum(cdf <= false_negative_rate for cdf in accumulate(binomial_pmf)))
