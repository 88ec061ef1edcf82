"""PII detection and redaction with a semi-Markov conditional random field (CRF).

The CRF scores whole candidate segments by their shape, checksums and context. This detects PII that
no single pattern can: national phone formats, mistyped card numbers, secrets, names and addresses.
Matches of the validated patterns are always reported as well.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from sirengrid.llm.batches import Columns, map_groups, make_text_udf
from sirengrid.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from sirengrid.llm.pii_segments import ANCHOR_PATTERN, find_candidate_runs
from sirengrid.llm.segment_crf import Run, SegmentCRF
from sirengrid.llm.words import to_strings

KINDS = (*PATTERN_KINDS, "national_id", "iban", "secret", "name", "address")
LABELS = (None, *KINDS)
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    n_shards: int = 6,
    n_epochs: int = 3,
) -> SegmentCRF:
    """Train the CRF on sentences with `text` and labelled `spans` (`kind`, `start`, `end`).

    At most `max_examples` are sampled by hash. Each shard is trained in a separate task, and the
    weights are averaged. Spans that match no candidate segment are ignored. A model trained on no
    examples detects nothing.
    """
    text_hash = xxhash64("text").alias("order")
    sample = (
        examples.select("text", "spans", text_hash).orderBy("order").limit(max_examples)
    )
    sharded = sample.withColumn("shard", pmod("order", lit(n_shards)))
    schema = "feature string, weights array<double>"
    fitted = map_groups(
        sharded, ["shard"], partial(_fit_shard, n_epochs), schema, 4 * n_shards
    )
    means = [
        F.round(F.sum(col("weights")[i]) / n_shards, 6) for i in range(len(LABELS))
    ]
    averaged = fitted.groupBy("feature").agg(array(*means).alias("weights")).toArrow()
    weights = np.asarray(pc.list_flatten(averaged["weights"])).reshape(-1, len(LABELS))
    return SegmentCRF(
        len(LABELS), dict(zip(averaged["feature"].to_pylist(), weights, strict=True))
    )


def detect_pii(spark: SparkSession, model: SegmentCRF, text: Column) -> Column:
    """Return an array of PII spans with `kind`, `start`, exclusive `end` and `by_pattern`.

    Spans are sorted in `KINDS` order, then by start. Offsets are in code points. Spans of different
    kinds can overlap. A null text has no spans.
    """
    detect = partial(_detect_batch, spark.sparkContext.broadcast(model))
    return make_text_udf(spark, detect, f"spans {SPANS_SCHEMA}")(text)["spans"]


def redact_pii(spark: SparkSession, model: SegmentCRF, text: Column) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. Null stays null.

    Overlapping spans are merged into one placeholder with the first span's kind.
    """
    redact = partial(_redact_batch, spark.sparkContext.broadcast(model))
    return coalesce(make_text_udf(spark, redact, "masked string")(text)["masked"], text)


def predict_spans(model: SegmentCRF, text: str) -> list[Span]:
    """Return the entity spans in the CRF's highest-scoring labelling of a text."""
    return [
        Span(LABELS[label], token_offsets[start][0], token_offsets[end - 1][1])
        for token_offsets, run in find_candidate_runs(text)
        for start, end, label in model.decode(run)
    ]


def _fit_shard(n_epochs: int, shard: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
    examples = []
    for row in shard.sort_by("order").to_pylist():
        spans = row["spans"] or ()
        labels = {
            (span["start"], span["end"]): LABELS.index(span["kind"]) for span in spans
        }
        for token_offsets, run in find_candidate_runs(row["text"] or ""):
            segments = list(run.segments)
            entities = [
                (start, end, label)
                for start, end, _ in segments
                if (
                    label := labels.get(
                        (token_offsets[start][0], token_offsets[end - 1][1])
                    )
                )
            ]
            examples.append((Run(run.n_tokens, segments), entities))
    model = SegmentCRF(len(LABELS))
    model.train(examples, n_epochs)
    yield from model.weights.items()


def _find_spans(model: SegmentCRF, text: str) -> list[tuple[str, int, int, bool]]:
    """Return all pattern matches, plus any predicted spans that they do not fully cover."""
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        covered[start:end] = True
    model_spans = (
        span
        for span in predict_spans(model, text)
        if not covered[span.start : span.end].all()
    )
    spans = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in model_spans),
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _filter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for the texts that may contain PII."""
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.binary()), ANCHOR_PATTERN)
    )
    return zip(indices.to_pylist(), to_strings(texts.take(indices)), strict=True)


def _detect_batch(model: Broadcast, texts: pa.Array) -> Columns:
    spans_by_row = [()] * len(texts)
    for row, text in _filter_candidate_texts(texts):
        spans_by_row[row] = _find_spans(model.value, text)
    return (spans_by_row,)


def _redact_batch(model: Broadcast, texts: pa.Array) -> Columns:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
    masked = [None] * len(texts)
    for row, text in _filter_candidate_texts(texts):
        parts, position = [], 0
        for kind, start, end, _ in sorted(
            _find_spans(model.value, text), key=lambda span: span[1]
        ):
            if start >= position:
                parts += text[position:start], f"[{kind.upper()}]"
            position = max(position, end)
        if parts:
            masked[row] = "".join([*parts, text[position:]])
    return (masked,)
