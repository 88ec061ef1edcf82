"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is compared with the benchmark passages by cosine similarity in a latent
space. Surrounding text can dilute the similarity of a copied item, so candidates are also retrieved
by exact n-gram lookup. Each candidate is verified using the word-level longest common subsequence
(LCS) of its surrounding window and the item, with a lower threshold if the window also contains the
answer. The corpus is only scanned, never shuffled; the benchmark is broadcast in blocks of bounded
size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sirengrid.llm.batches import (
    Columns,
    map_texts,
    concat_ranges,
    slice_by_size,
    rows_to_columns,
)
from sirengrid.llm.documents import quoted_col, select_id_and_text, row_key
from sirengrid.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    split_passages,
    hashes_to_slots,
)
from sirengrid.llm.words import GOLDEN_RATIO_64, Words, mix64, split_words
from sirengrid.operators.joins import lookup
from sirengrid.runtime import materialize, materialize_with_size

MATCH_SCHEMA = (
    "struct<item_id: bigint, overlap: double, cosine: double, near_word: bigint, "
    "has_answer: boolean>"
)
# Items without an answer are treated as completion tasks, with this many final words as the answer.
SUFFIX_WORDS = 3
# Number of similarity scores that a task holds in memory at once.
SCORES_PER_CHUNK = 2**19
# Number of seed-matched passage pairs whose vectors a task holds in memory at once.
PAIRS_PER_CHUNK = 2**13


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for deciding whether a document window matches a benchmark item.

    A passage is a candidate if its cosine similarity to an item passage is at least `min_cosine`
    and its projection onto that passage's vector is at least `min_reach` times the vector's norm.
    A passage that shares `min_words` consecutive words with the item is a candidate regardless of
    similarity, so no verbatim copy is missed.

    A candidate matches if its window contains, in order, `min_overlap` of the item's words
    (`min_overlap_with_answer` if the answer is also present), `min_excerpt` of one full item
    passage, or `min_run` consecutive words. The overlap weighted by squared IDF must also reach
    half the required fraction, so common words alone never match. Items shorter than `min_words`
    words are ignored. Each kana or Chinese character counts as one word.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_reach: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_excerpt: float = 0.8
    min_words: int = 6
    block_bytes: int = 2**21
    min_run: int = 13


DEFAULT_CONTAMINATION_SETTINGS = ContaminationSettings()


@dataclass
class Phrase:
    """A sequence of word hashes to search for, with their IDF weights."""

    words: np.ndarray
    rarity: np.ndarray

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks = defaultdict(int)
        for position, word in enumerate(self.words.tolist()):
            position_masks[word] |= 1 << position
        return dict(position_masks)

    def n_in_order(self, window: list[int]) -> int:
        """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for mask in filter(None, map(self._places.get, window)):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()

    def rare_share(self, window: np.ndarray) -> float:
        """Return the fraction of the phrase's squared TF-IDF weight covered by `window`."""
        return (self.rarity[np.isin(self.words, window)] ** 2).sum() / (
            self.rarity**2
        ).sum()

    def telling_runs(self, size: int) -> np.ndarray:
        """Return hashes of the n-grams whose mean squared IDF is at least half the phrase's."""
        cumulative = np.concatenate(([0], np.cumsum(self.rarity**2, dtype=float)))
        weights = cumulative[size:] - cumulative[:-size]
        return _hash_ngrams(self.words, size)[
            2 * weights * len(self.words) >= size * cumulative[-1]
        ]


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    phrase: Phrase
    answer: bytes
    runs: np.ndarray


class _SeedIndex(NamedTuple):
    """Sorted hashes of short word n-grams (seeds), and the passage in which each starts."""

    hashes: np.ndarray
    passage: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block. All fields except `items` and `seeds` are per passage."""

    items: list[_BenchmarkItem]
    seeds: _SeedIndex
    item_of: np.ndarray
    start: np.ndarray
    excerpts: list[Phrase]
    directions: np.ndarray
    min_cosine: np.ndarray
    min_product: np.ndarray


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_CONTAMINATION_SETTINGS,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `matches` for each input row.

    The benchmark must have `item_id` and `text` columns. Each match describes the best window for
    an item: the fraction of the item's words matched (`overlap`), the passage similarity
    (`cosine`), the approximate start offset (`near_word`), and whether the answer is present
    (`has_answer`). Matching ignores case and punctuation. Null and empty texts on either side never
    match, and exact duplicate items count once.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_matches = _find_benchmark_matches(texts, benchmark, settings, answer_column)
    matches = coalesce("matches", array().cast(f"array<{MATCH_SCHEMA}>"))
    keys = texts.select("doc_id", row_key().alias("key"))
    return lookup(
        keys, doc_matches, ["key"], extra_bytes=56 * F.size("matches") + 24
    ).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).cast("bigint").alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_CONTAMINATION_SETTINGS,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `detect_contamination` flags, preserving all columns."""
    doc_matches = _find_benchmark_matches(
        select_id_and_text(docs, id_column, text_column),
        benchmark,
        settings,
        answer_column,
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )
    return lookup(
        keyed_docs, doc_matches.select("key"), ["key"], "left_anti", lit(24)
    ).select("row.*")


def _find_benchmark_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings,
    answer_column: str | None,
) -> DataFrame:
    """Return `key` and `matches` for each document with at least one benchmark match."""
    sc = texts.sparkSession.sparkContext
    answer = quoted_col(answer_column) if answer_column else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    )
    items, _, n_bytes = materialize_with_size(items.distinct())
    space = fit_latent_space(texts, items, settings.rank)
    broadcast_space = sc.broadcast(space)
    keyed_texts = texts.select(row_key().alias("key"), "text")

    schema = f"key struct<doc_id: bigint, text_hash: bigint>, match {MATCH_SCHEMA}"
    n_blocks = max(1, math.ceil(n_bytes / settings.block_bytes))
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block
        ).toArrow()
        broadcast_index = sc.broadcast(_build_index(block_items, space, settings))
        search = partial(_search_batch, broadcast_space, broadcast_index, settings)
        block_matches.append(materialize(map_texts(keyed_texts, search, schema)))
    best_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("key", "match.item_id")
        .agg(F.max("match"))
    )
    matches = sort_array(collect_list("match")).alias("matches")
    return best_matches.toDF("key", "item_id", "match").groupBy("key").agg(matches)


def _build_index(
    block: pa.Table, space: LatentSpace, settings: ContaminationSettings
) -> _BenchmarkIndex:
    words, answers = (
        split_words(block[name].combine_chunks()) for name in ("text", "answer")
    )
    idf = space.idf[hashes_to_slots(words.hashes)]
    items = []
    spans = zip(pairwise(words.offsets), pairwise(answers.offsets), strict=True)
    for item_id, (text_span, answer_span) in zip(
        block["item_id"].to_pylist(), spans, strict=True
    ):
        phrase = Phrase(words.hashes[slice(*text_span)], idf[slice(*text_span)])
        answer = (
            answers.hashes[slice(*answer_span)].tobytes()
            or phrase.words[-SUFFIX_WORDS:].tobytes()
        )
        items.append(
            _BenchmarkItem(
                item_id, phrase, answer, phrase.telling_runs(settings.min_run)
            )
        )

    passages = split_passages(words)
    vectors = space.project(passages)
    norms = np.linalg.norm(vectors, axis=1)
    is_indexed = words.counts[passages.text] >= settings.min_words
    hashes, passage_indices = _build_seed_index(words, passages, settings.min_words)
    seeds = _SeedIndex(hashes, (np.cumsum(is_indexed) - 1)[passage_indices])
    item_indices = passages.text[is_indexed]
    starts = passages.start[is_indexed]
    norms = norms[is_indexed]
    excerpts = []
    for item_idx, start in zip(item_indices, starts, strict=True):
        item_phrase = items[item_idx].phrase
        span = slice(start, start + PASSAGE_WORDS)
        excerpts.append(Phrase(item_phrase.words[span], item_phrase.rarity[span]))
    # A short item fills only part of a passage, which lowers the similarity of even an exact copy.
    fill_ratio = np.array([len(excerpt.words) for excerpt in excerpts]) / PASSAGE_WORDS
    # A passage with a zero latent vector has no direction, so only seed lookup can retrieve it.
    min_product = np.where(norms > 0, settings.min_reach * norms, np.inf)
    thresholds = settings.min_cosine * np.sqrt(fill_ratio), min_product
    return _BenchmarkIndex(
        items,
        seeds,
        item_indices,
        starts,
        excerpts,
        _normalize_vectors(vectors[is_indexed]),
        *thresholds,
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words."""
    ngram_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def _build_seed_index(words: Words, passages: Passages, size: int) -> _SeedIndex:
    """Index every n-gram of `size` words that does not cross a text boundary."""
    ngram_counts = np.maximum(words.counts - max(size, 1) + 1, 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    hashes = _hash_ngrams(words.hashes, max(size, 1))[starts]
    passage_offsets = words.offsets[passages.text] + passages.start
    word_to_passage = np.repeat(
        np.arange(len(passage_offsets)),
        np.diff(passage_offsets, append=len(words.hashes)),
    )
    order = np.argsort(hashes)
    return _SeedIndex(hashes[order], word_to_passage[starts[order]])


def _find_seed_matches(
    seeds: _SeedIndex, vectors: np.ndarray, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage, benchmark passage, cosine) for each pair that shares a seed."""
    low, high = (
        index.seeds.hashes.searchsorted(seeds.hashes, side)
        for side in ("left", "right")
    )
    hits = np.column_stack(
        [column[high > low] for column in (seeds.passage, low, high - low)]
    )
    passage_indices, low, counts = np.unique(hits, axis=0).T
    n_queries = len(index.directions)
    for chunk in slice_by_size(counts, PAIRS_PER_CHUNK):
        rows = np.repeat(passage_indices[chunk], counts[chunk])
        queries = index.seeds.passage[concat_ranges(low[chunk], counts[chunk])]
        rows, queries = np.divmod(np.unique(rows * n_queries + queries), n_queries)
        cosines = np.einsum(
            "ij,ij->i", _normalize_vectors(vectors[rows]), index.directions[queries]
        )
        yield from zip(rows.tolist(), queries.tolist(), cosines.tolist(), strict=True)


def _find_candidates(
    vectors: np.ndarray, index: _BenchmarkIndex
) -> list[tuple[int, int, float]]:
    """Return (passage, benchmark passage, cosine) for pairs that meet the similarity thresholds."""
    candidates, n_queries = [], len(index.directions)
    chunk_size = max(SCORES_PER_CHUNK // max(n_queries, 1), BLOCK_WORDS)
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors[start : start + chunk_size]
        products = chunk @ index.directions.T
        norms = np.sqrt(np.einsum("ij,ij->i", chunk, chunk))
        rows, queries = np.divmod(
            np.flatnonzero(products >= index.min_product), n_queries
        )
        cosines = products[rows, queries] / norms[rows]
        is_similar = cosines >= index.min_cosine[queries]
        columns = (
            column[is_similar].tolist() for column in (rows + start, queries, cosines)
        )
        candidates += zip(*columns, strict=True)
    return candidates


def _search_batch(
    space: Broadcast,
    shared: Broadcast,
    settings: ContaminationSettings,
    batch: pa.RecordBatch,
) -> Columns:
    index = shared.value
    words = split_words(batch["text"])
    passages, best_matches = split_passages(words), {}
    vectors = space.value.project(passages)
    seeds = _build_seed_index(words, passages, settings.min_words)
    candidates = chain(
        _find_candidates(vectors, index), _find_seed_matches(seeds, vectors, index)
    )
    for passage_idx, query_idx, cosine in candidates:
        doc_idx, item_idx = passages.text[passage_idx], index.item_of[query_idx]
        item = index.items[item_idx]
        excerpt = index.excerpts[query_idx]
        start = int(passages.start[passage_idx] - index.start[query_idx])
        length = len(item.phrase.words)
        padding = PASSAGE_WORDS + length // 4
        doc_words = words.hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
        window = doc_words[max(start - padding, 0) : start + length + padding]
        if result := _verify_candidate(item, excerpt, window, settings):
            match = (
                item.item_id,
                result[0],
                round(min(cosine, 1), 3),
                max(start, 0),
                result[1],
            )
            best_matches[doc_idx, item_idx] = max(
                match, best_matches.get((doc_idx, item_idx), match)
            )
    return rows_to_columns(
        (batch["key"][doc_idx].as_py(), match)
        for (doc_idx, _), match in best_matches.items()
    )


def _verify_candidate(
    item: _BenchmarkItem,
    excerpt: Phrase,
    window: np.ndarray,
    settings: ContaminationSettings,
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if the window matches the item, otherwise None."""
    words = window.tolist()
    lcs_length = item.phrase.n_in_order(words)
    if lcs_length < settings.min_words:
        return None
    overlap = lcs_length / len(item.phrase.words)
    has_answer = item.answer in window.tobytes()
    threshold = settings.min_overlap_with_answer if has_answer else settings.min_overlap
    if overlap >= threshold and item.phrase.rare_share(window) >= threshold / 2:
        return overlap, has_answer
    is_excerpt = (
        lcs_length >= settings.min_excerpt * PASSAGE_WORDS
        and excerpt.n_in_order(words) >= settings.min_excerpt * PASSAGE_WORDS
        and excerpt.rare_share(window) >= settings.min_excerpt / 2
    )
    has_ngram_match = (
        lcs_length >= settings.min_run
        and np.isin(item.runs, _hash_ngrams(window, settings.min_run)).any()
    )
    return (overlap, has_answer) if is_excerpt or has_ngram_match else None
