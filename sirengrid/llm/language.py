"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each codeword bit has a binary naive Bayes classifier over hashed
character n-grams. A text is assigned the language whose codeword is nearest to its predicted bits.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit contributes according to its
margin and its classifier's accuracy on that language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    struct,
    try_element_at,
    xxhash64,
)

from sirengrid.llm.batches import (
    Columns,
    to_list_array,
    slice_batches,
    map_partitions,
    map_texts,
    counts_to_offsets,
    make_text_udf,
)
from sirengrid.llm.documents import quoted_col
from sirengrid.llm.words import SPACE, fold, to_strings

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
N_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256
MAX_BITS = 31
SMOOTHING = 0.1

# A margin is a text's mean n-gram log-odds, shrunk toward 0 by this many neutral pseudo-counts.
PRIOR_NGRAMS = 8
MARGIN_GAIN = 4.0

# The multiplier of Knuth's multiplicative hash.
_HASH_MULTIPLIER = np.uint32(2654435761)

PREDICTION_SCHEMA = (
    "lang string, score double, runner_up string, ambiguous boolean, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: `codes` (language by bit, +1 or -1), per-bit `weights` and `reliability`."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins and a mask of the texts that contain a letter."""
        ngrams, offsets = _hash_ngrams(texts)
        n_chars = np.diff(offsets)
        has_letter = n_chars > 0
        totals = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            char_log_odds = sum(weights.take(buckets) for buckets in ngrams)
            totals[has_letter, bit] = np.add.reduceat(
                char_log_odds, offsets[:-1][has_letter]
            )
        return (
            MARGIN_GAIN * totals / (MAX_NGRAM_ORDER * n_chars + PRIOR_NGRAMS)[:, None],
            has_letter,
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted logistic loss of each text against each codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        positive_weights, negative_weights = (
            self.reliability * (self.codes == sign) for sign in (1, -1)
        )
        return positive_loss @ positive_weights.T + negative_loss @ negative_weights.T


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a matrix of well-separated +1/-1 codewords, with one row per language.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best of several seeded random codes with balanced bits.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0), int)
    if 2 ** (n_languages - 1) - 1 <= MAX_BITS:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced = np.repeat(
        2 * (np.arange(n_languages)[:, None] % 2) - 1, MAX_BITS, axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    docs: DataFrame,
    calibration_rows: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the n-gram counts of all labelled rows that contain a letter.

    Per-bit reliability is estimated on a hash-based sample of about `calibration_rows` texts per
    language. Rows are not deduplicated. If no row qualifies, the model has no languages.
    """
    labelled_docs = docs.select(
        quoted_col(text_column).alias("text"),
        quoted_col(label_column).cast("string").alias("lang"),
    ).filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")

    totals = (
        map_partitions(
            labelled_docs, _count_ngrams, "lang string, bucket int, n bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    counts = np.zeros((len(languages), N_BUCKETS))
    if languages:
        rows = pc.index_in(totals["lang"], pa.array(languages))
        counts[np.asarray(rows), np.asarray(totals["bucket"])] = np.asarray(totals["n"])

    codes = build_codewords(len(languages))
    model = LanguageModel(
        languages, codes, _compute_bit_weights(counts, codes), np.ones(codes.shape)
    )
    if len(languages) < 2:
        return model
    fractions = [
        min(1.0, calibration_rows / doc_counts[language]) for language in languages
    ]
    fraction = try_element_at(
        map_from_arrays(lit(list(languages)), lit(fractions)), "lang"
    )
    sample = labelled_docs.filter(pmod(xxhash64("text"), lit(2**40)) < fraction * 2**40)
    return replace(model, reliability=_estimate_reliability(sample, model))


def detect_language(
    spark: SparkSession, model: LanguageModel, text: Column, min_score: float = 0.6
) -> Column:
    """Return a struct column with the predicted `lang`, its `score` (0 to 1) and the `runner_up`.

    Predictions scoring below `min_score` are `ambiguous`. Null texts and texts without letters are
    labelled `und` with score 0. Both cases are marked `rejected`. A model with no languages labels
    every text `und` and rejects only those without letters.
    """
    predict = partial(
        _predict_languages, spark.sparkContext.broadcast(model), min_score
    )
    return make_text_udf(spark, predict, PREDICTION_SCHEMA)(text)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `detect_language` rejects, preserving all columns."""
    prediction = detect_language(
        docs.sparkSession, model, quoted_col(text_column), min_score
    )
    scored_docs = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
    return scored_docs.filter(~col("verdict.rejected")).select("row.*")


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each character, per order, and the text offsets.

    Texts are normalized to lowercase words, each followed by one space, and left-padded with
    spaces.
    """
    strings = to_strings(texts)
    chars = fold(" ".join([*strings, ""]), keep_digits=False)
    keep_mask = chars != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    raw_offsets = counts_to_offsets([len(string) + 1 for string in strings])
    offsets = counts_to_offsets(
        np.add.reduceat(keep_mask, raw_offsets[:-1], dtype=np.int64)
    )
    chars = chars[keep_mask]
    text_starts = offsets[:-1][np.diff(offsets) > 0]

    ngrams, hashes = [], np.zeros_like(chars)
    for _ in range(MAX_NGRAM_ORDER):
        hashes = (hashes + chars) * _HASH_MULTIPLIER
        ngrams.append((hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp))
        chars = np.roll(chars, 1)
        chars[text_starts] = SPACE
    return ngrams, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(N_BUCKETS, np.int64))
    for batch in slice_batches(batches):
        for language in batch["lang"].unique():
            ngrams, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] += np.bincount(
                np.concatenate(ngrams), minlength=N_BUCKETS
            )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]


def _compute_bit_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute each bit's log-odds per bucket, weighting languages equally regardless of size."""
    weights = np.zeros((codes.shape[1], N_BUCKETS), np.float32)
    totals = counts.sum(axis=1, keepdims=True)
    for bit, signs in enumerate(codes.T):
        probs = counts / totals + SMOOTHING / max(totals.min(), N_BUCKETS)
        weights[bit] = np.log(
            probs[signs > 0].mean(axis=0) / probs[signs < 0].mean(axis=0)
        )
    return weights


def _estimate_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy on each language, normalized to a mean of 1 per language."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def predict_bits(batch: pa.RecordBatch) -> Columns:
        margins, has_letter = broadcast_model.value.margins(batch["text"])
        bits = (margins[has_letter] > 0).ravel()
        return batch["lang"], to_list_array(
            bits, counts_to_offsets(has_letter * margins.shape[1])
        )

    bit_counts = (
        map_texts(sample, predict_bits, "lang string, bits array<boolean>")
        .select("lang", posexplode("bits").alias("bit", "is_set"))
        .groupBy("lang", "bit")
        .agg(count_if("is_set"), count("*"))
    )
    accuracy = np.ones(model.codes.shape)
    for language, bit, n_set, n_texts in bit_counts.collect():
        cell = model.languages.index(language), bit
        n_correct = n_set if model.codes[cell] > 0 else n_texts - n_set
        accuracy[cell] = (n_correct + 1) / (n_texts + 2)
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def _predict_languages(shared: Broadcast, min_score: float, texts: pa.Array) -> Columns:
    model = shared.value
    margins, has_letter = model.margins(texts)
    # Pad with `und` at infinite distance, so it is selected only when no language is left.
    distances = np.pad(
        model.distances(margins), ((0, 0), (0, 2)), constant_values=np.inf
    )
    labels = np.array([*model.languages, UNDETERMINED, UNDETERMINED], object)
    best, runner_up = labels[np.argsort(distances, axis=1, kind="stable")[:, :2]].T
    has_prediction = has_letter & bool(model.languages)
    score = np.zeros(len(texts))
    shifted_distances = distances[has_prediction] - distances[has_prediction].min(
        axis=1, keepdims=True
    )
    score[has_prediction] = 1 / np.exp(-shifted_distances).sum(axis=1)
    best[~has_prediction] = runner_up[~has_prediction] = UNDETERMINED
    ambiguous = has_prediction & (score < min_score)
    return best, score, runner_up, ambiguous, ambiguous | ~has_letter
