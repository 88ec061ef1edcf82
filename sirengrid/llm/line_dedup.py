"""Hash-based deduplication of lines, paragraphs and long passages across a corpus.

Each text is split into normalized units, the units are grouped by digest across the corpus, and all
but the first occurrence of each are removed. A passage pasted into the middle of a line shares no
line with its source, so word n-grams are also used as units. They are selected by content
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so every copy yields the same n-grams.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from sirengrid.llm.batches import Columns, map_texts, counts_to_offsets, rows_to_columns
from sirengrid.llm.documents import quoted_col, select_id_and_text, row_key
from sirengrid.llm.words import (
    GOLDEN_RATIO_64,
    SPACE,
    fold,
    mix64,
    plain_words,
    to_strings,
)
from sirengrid.operators.joins import lookup, salted_join
from sirengrid.runtime import materialize

# Match a line or paragraph, including trailing line breaks. Paragraphs end at a blank line.
PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"\S.*?(?:\n[^\S\n]*\n\s*|\Z)", re.DOTALL),
}
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, first_doc_id: bigint, first_start: bigint>>"


@dataclass(frozen=True)
class UnitSettings:
    """Settings for deduplication units: each 'line' or 'paragraph', plus word n-grams.

    Any line or paragraph with at least one word is a unit, unless it is shorter than `min_chars`.
    N-grams are half of `passage_words` long and are sampled so that every repeated passage of
    `passage_words` words contains one. At most one n-gram's length remains at each end of such a
    passage. Set `passage_words` to None to disable n-grams.
    """

    kind: str = "line"
    min_chars: int = 0
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in PATTERNS or (self.passage_words or 4) < 4:
            raise ValueError(
                f"units are {list(PATTERNS)}, and a passage has four words or more"
            )


DEFAULT_UNIT_SETTINGS = UnitSettings()


def deduplicate_units(
    docs: DataFrame,
    units: UnitSettings = DEFAULT_UNIT_SETTINGS,
    rank_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first occurrence of each unit in the corpus and remove its duplicates.

    Units are compared by their words, ignoring case, punctuation and whitespace. Occurrences are
    ordered by `rank_column` (if given), then id, then offset, all ascending with nulls last.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_removed`, `removed_chars` and
    `removed`. `removed` lists each removed span's `start` and `end`, in code points of the original
    text, and the location of the retained copy of its first unit. Overlapping units are merged into
    one span. Null text stays null. Rows with the same id and text are treated as one document and
    get the same result.
    """
    ranked_docs = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        quoted_col(text_column).alias("text"),
        (quoted_col(rank_column) if rank_column else lit(0))
        .cast("double")
        .alias("rank"),
    ).withColumn("text_hash", row_key()["text_hash"])
    schema = "doc_id bigint, text_hash bigint, rank double, start bigint, end bigint, digest binary"
    removal_spans = _merge_removal_spans(
        _find_duplicate_units(
            materialize(map_texts(ranked_docs, partial(_hash_units, units), schema))
        )
    )

    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "key", row_key()
    )
    texts_with_spans = lookup(
        texts, removal_spans, ["key"], extra_bytes=48 * size("removed") + 24
    )
    removed = coalesce("removed", array().cast(SPANS_SCHEMA)).alias("removed")
    schema = f"doc_id bigint, text string, n_removed bigint, removed_chars bigint, removed {SPANS_SCHEMA}"
    return map_texts(
        texts_with_spans.select("doc_id", "text", removed), _remove_spans, schema
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return units entirely after the first occurrence of their digest, along with its location."""
    doc_sort_key = struct(
        isnull("rank").alias("no_rank"),
        "rank",
        isnull("doc_id").alias("no_id"),
        "doc_id",
        "text_hash",
    )
    first_occurrence = F.min(
        struct(doc_sort_key.alias("document"), "start", "end")
    ).alias("first")
    digest_stats = units.groupBy("digest").agg(
        first_occurrence, count("*").alias("n_rows")
    )
    duplicate_digests = digest_stats.filter(col("n_rows") > 1)
    is_duplicate = (doc_sort_key != col("first.document")) | (
        col("start") >= col("first.end")
    )
    return (
        salted_join(
            units, duplicate_digests, ["digest"], ["doc_id", "text_hash", "start"]
        )
        .filter(is_duplicate)
        .select(
            struct("doc_id", "text_hash").alias("key"),
            "start",
            "end",
            struct("first.document.doc_id", "first.start").alias("kept_at"),
        )
        .distinct()
    )


def _merge_removal_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicate units into an array of `removed` spans per document."""
    window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(window.rangeBetween(Window.unboundedPreceding, -1))
    is_new_span = prev_max_end.isNull() | (col("start") >= prev_max_end)
    span = struct("cut", "end", "opening.kept_at.doc_id", "opening.kept_at.start")
    return (
        duplicates.withColumn("cut", when(is_new_span, col("start")))
        .withColumn("cut", F.max("cut").over(window))
        .groupBy("key", "cut")
        .agg(
            F.max("end").alias("end"),
            F.min(struct("start", "kept_at")).alias("opening"),
        )
        .groupBy("key")
        .agg(sort_array(collect_list(span)).cast(SPANS_SCHEMA).alias("removed"))
    )


def _hash_units(units: UnitSettings, batch: pa.RecordBatch) -> Columns:
    """Compute the offsets and digest of each unit in the batch."""
    words, records = plain_words(batch["text"]), []
    for row_idx, text in enumerate(to_strings(batch["text"])):
        hashes = words.hashes[words.offsets[row_idx] : words.offsets[row_idx + 1]]
        hash_view = memoryview(hashes)
        for start, end, start_word, end_word in _find_unit_offsets(
            units, text, hashes
        ).tolist():
            records.append(
                (
                    row_idx,
                    start,
                    end,
                    xxhash.xxh3_128_digest(hash_view[start_word:end_word]),
                )
            )
    if not records:
        return []
    row_indices, *columns = rows_to_columns(records)
    return (
        *batch.select(["doc_id", "text_hash", "rank"])
        .take(np.array(row_indices))
        .columns,
        *columns,
    )


def _find_unit_offsets(
    units: UnitSettings, text: str, hashes: np.ndarray
) -> np.ndarray:
    """Return one row per unit: start and end character offsets, then start and end word offsets."""
    is_word_char = fold(f" {text} ") != SPACE
    word_starts, word_ends = (
        np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2).T
    )
    spans = np.array([unit.span() for unit in PATTERNS[units.kind].finditer(text)], int)
    spans = spans.reshape(-1, 2)
    start_idx, end_idx = np.searchsorted(word_starts, spans).T
    normalized_offsets = counts_to_offsets(word_ends - word_starts + 1)
    meets_min_length = (
        normalized_offsets[end_idx] - normalized_offsets[start_idx] > units.min_chars
    )
    unit_offsets = np.column_stack([spans, start_idx, end_idx])[meets_min_length]
    if units.passage_words is None or len(hashes) < units.passage_words:
        return unit_offsets

    # Winnowing: in each `passage_words` window, select the n-gram with the lowest first-bigram hash.
    ngram_size = units.passage_words // 2
    bigram_hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])[
        : len(hashes) - ngram_size + 1
    ]
    min_positions = sliding_window_view(
        bigram_hashes, units.passage_words - ngram_size + 1
    ).argmin(axis=1)
    start_idx = np.unique(min_positions + np.arange(len(min_positions)))
    ngram_offsets = [
        word_starts[start_idx],
        word_ends[start_idx + ngram_size - 1],
        start_idx,
        start_idx + ngram_size,
    ]
    return np.vstack([unit_offsets, np.column_stack(ngram_offsets)])


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    results = []
    null_mask = batch["text"].is_null().to_pylist()
    rows = zip(
        to_strings(batch["text"]), null_mask, batch["removed"].to_pylist(), strict=True
    )
    for text, is_null, spans in rows:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        remaining_text = "".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )
        results.append(
            (
                None if is_null else remaining_text,
                len(spans),
                len(text) - len(remaining_text),
            )
        )
    return batch["doc_id"], *rows_to_columns(results), batch["removed"]
