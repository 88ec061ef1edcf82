"""Tests that line, paragraph and passage deduplication keeps only the first occurrence."""

import random
import re

from pyspark.sql.functions import col, when

from sirengrid.llm.line_dedup import UnitSettings, deduplicate_units
from sirengrid.llm.queries import repeated_line_removal
from sirengrid.runtime import BROADCAST_LIMIT
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, settings


def reference_line_dedup(rows):
    first_seen = {}
    for doc_id, text in sorted(rows):
        deduped_text, removed_spans, start = "", [], 0
        for line in re.findall(".*\n|.+", text):
            dedup_key = " ".join(re.findall(r"[^\W_]+", line.lower()))
            if dedup_key and first_seen.setdefault(dedup_key, (doc_id, start)) != (
                doc_id,
                start,
            ):
                removed_spans.append((start, start + len(line), *first_seen[dedup_key]))
            else:
                deduped_text += line
            start += len(line)
        yield doc_id, deduped_text, len(removed_spans), len(text) - len(
            deduped_text
        ), removed_spans


def test_matches_reference_with_hot_key_and_very_long_document(spark):
    rng = random.Random(9)
    hot_line = generate_text(rng, 15, "far")
    shared_lines = [generate_text(rng, 60, "east") for _ in range(20)]

    def generate_line():
        duplicates = [hot_line, f" {hot_line.upper()}!", rng.choice(shared_lines)]
        return rng.choice([*duplicates, "ok", "", generate_text(rng, 20)])

    rows = [
        (n, "\n".join(generate_line() for _ in range(5000 if n == 7 else 6)))
        for n in range(300)
    ]
    with settings(spark, {BROADCAST_LIMIT.setting: 0}):
        result = deduplicate_units(
            create_documents_df(spark, rows), UnitSettings(passage_words=None)
        )
        assert_same_rows(result, reference_line_dedup(rows))


def test_removes_short_duplicate_lines_regardless_of_frequency(spark):
    rows = [(n, f"page {n}\n---\nAll rights reserved.") for n in range(50)]
    rows += [(50, "Ok\nx"), (51, "ok!\ny\nY")]
    expected = [
        rows[0],
        *((n, f"page {n}\n---\n") for n in range(1, 50)),
        rows[50],
        (51, "y\n"),
    ]
    result = deduplicate_units(create_documents_df(spark, rows))
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_removes_inline_duplicate_passages_and_preserves_surrounding_text(spark):
    rng = random.Random(19)
    passages = [
        generate_text(rng, n_words, "south")
        for n_words in (*[50] * 40, *range(51, 91), 20)
    ]
    doc_parts = [
        (generate_text(rng, n % 70), passages[n % 81], generate_text(rng, 30))
        for n in range(3 * 81)
    ]
    texts = [" ".join(parts) for parts in doc_parts]
    for row in deduplicate_units(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        (prefix, passage, suffix), source_id = doc_parts[row.doc_id], row.doc_id % 81
        if source_id in (row.doc_id, 80):
            assert (row.text, row.removed) == (texts[row.doc_id], [])
            continue
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        for start, end, first_doc_id, first_start in row.removed:
            assert first_doc_id in range(source_id, row.doc_id, 81)
            assert texts[first_doc_id][first_start:].startswith(
                texts[row.doc_id][start:end]
            )
        n_removed_words = len(texts[row.doc_id].split()) - len(row.text.split())
        assert n_removed_words >= max(25, len(passage.split()) - 50)


def test_single_repeated_word_keeps_one_span_at_each_end(spark):
    (row,) = deduplicate_units(
        create_documents_df(spark, [(1, "ha " * 30_000)])
    ).collect()
    assert (row.text.split(), row.n_removed) == (["ha"] * 50, 1)


def test_keeps_paragraphs_in_best_ranked_document(spark):
    docs = create_documents_df(
        spark, [(1, "a\nb\n\nc\n \nA, b."), (2, "d\n\n\na b"), (3, "a")]
    )
    docs = docs.withColumn("age", when(col("doc_id") == 2, 5))
    result = deduplicate_units(
        docs, UnitSettings("paragraph", min_chars=1), rank_column="age"
    )
    expected = [
        (1, "c\n \n", [(0, 5, 2, 4), (9, 14, 2, 4)]),
        (2, "d\n\n\na b", []),
        (3, "a", []),
    ]
    assert_same_rows(result.select("doc_id", "text", "removed"), expected)


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "same\nown"),
        (1, "same"),
        (1, "same"),
        (2, None),
        (3, ""),
        (4, "..\n..\nsame"),
    ]
    result = deduplicate_units(
        create_documents_df(spark, rows), UnitSettings(min_chars=0)
    )
    expected = [
        (None, "own"),
        (1, "same"),
        (1, "same"),
        (2, None),
        (3, ""),
        (4, "..\n..\n"),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert deduplicate_units(create_documents_df(spark, [])).isEmpty()


def test_job_removes_all_duplicate_lines_and_passages_and_keeps_unique_text(
    spark, sample_dir
):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    results = sorted(repeated_line_removal(spark, sample_dir).collect())
    first_seen = {}
    for (_, text), result, (*_, line_spans) in zip(
        sorted(rows), results, reference_line_dedup(rows), strict=True
    ):
        removed_offsets, duplicate_line_offsets = (
            {pos for start, end, *_ in spans for pos in range(start, end)}
            for spans in (result.removed, line_spans)
        )
        tokens = list(re.finditer(r"[^\W_]+", text))
        words = [token[0].lower() for token in tokens]
        duplicates_by_size = {25: [], 50: []}
        for size, duplicate_spans in duplicates_by_size.items():
            for pos in range(len(words) - size + 1):
                ngram_hash = hash(tuple(words[pos : pos + size]))
                doc_id = result.doc_id
                if first_seen.setdefault(ngram_hash, (doc_id, pos + size)) <= (
                    doc_id,
                    pos,
                ):
                    duplicate_spans.append(
                        range(tokens[pos].start(), tokens[pos + size - 1].end())
                    )
        assert (
            duplicate_line_offsets
            <= removed_offsets
            <= duplicate_line_offsets.union(*duplicates_by_size[25])
        )
        assert not any(map(removed_offsets.isdisjoint, duplicates_by_size[50]))
        assert result.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed_offsets
        )
