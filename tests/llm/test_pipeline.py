"""Every pipeline stage is applied, and clean documents pass through unchanged."""

import random

from pyspark.sql.functions import col

import corpus_pipeline
from sirengrid.llm.pieces import decode_tokens
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    perturb_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, rows, benchmark_texts):
    docs_df = add_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA
        )
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_drops_or_redacts_bad_documents_and_preserves_clean_ones(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(18)
    clean_rows = [
        (n, generate_text(rng, 120, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    benchmark_text, prefix, unlabelled_text = (generate_text(rng, 30) for _ in range(3))
    injected_rows = [
        *(
            (100, None, "north"),
            (101, "12 34 !!", "north"),
            (102, clean_rows[0][1], "north"),
            clean_rows[1],
        ),
        (103, perturb_text(rng, clean_rows[4][1], 1), None),
        (
            104,
            f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 9)}",
            "north",
        ),
        # The email address is synthetic.
        (105, f"{prefix} jo@made.example", "north"),
        (None, unlabelled_text, None),
    ]
    docs_df = write_corpus(
        spark, tmp_path, clean_rows + injected_rows, [benchmark_text]
    )
    original_spool = corpus_pipeline.spool
    schemas = []

    def record_schema(rows, name):
        schemas.append(rows.dtypes)
        return original_spool(rows, name)

    monkeypatch.setattr(corpus_pipeline, "spool", record_schema)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [row[:2] for row in clean_rows] + [
        (105, f"{prefix} [EMAIL]"),
        (None, unlabelled_text),
    ]
    assert_same_rows(
        tokens_df.select("doc_id", decode_tokens(spark, col("token_ids"))), expected
    )
    assert schemas == [docs_df.dtypes] * 4 + [tokens_df.dtypes]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
