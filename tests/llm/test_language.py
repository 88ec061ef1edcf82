"""Tests for language identification: error-correcting codes, held-out accuracy and rejection."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from sirengrid.llm.language import (
    build_codewords,
    drop_unidentified,
    fit_language_model,
    detect_language,
)
from sirengrid.llm.queries import document_languages
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def fit(spark, rows):
    return fit_language_model(
        add_conflicting_columns(
            create_small_dataframe(spark, rows, "text string, lang string")
        )
    )


def predict_languages(spark, model, texts):
    docs = create_documents_df(spark, enumerate(texts))
    docs = docs.select("doc_id", detect_language(spark, model, col("text")))
    return [prediction for _, prediction in sorted(docs.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    rows = [
        (generate_text(rng, 40, lang), lang)
        for lang in [*SYLLABLES, *["north"] * 8] * 10
    ]
    return fit(spark, [*rows, (None, "north"), ("unlabelled", None), ("123", "digits")])


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 6)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    codes = build_codewords(n_languages)
    hamming_distances = (codes[:, None] != codes).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert (
        hamming_distances.min() >= distance
        and (codes.min(axis=0) < codes.max(axis=0)).all()
    )


def test_detects_language_of_short_and_very_long_unseen_texts(spark, model):
    rng = random.Random(15)
    languages = list(SYLLABLES) * 25
    texts = [
        generate_text(rng, 100_000 if n == 0 else 4, lang).title()
        for n, lang in enumerate(languages)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [prediction.lang for prediction in predictions] == languages
    assert not any(prediction.rejected for prediction in predictions)


def test_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    for bit in range(model.codes.shape[1]):
        margins = 3.0 * model.codes
        margins[:, bit] *= -1
        assert model.distances(margins).argmin(axis=1).tolist() == [0, 1, 2, 3]
    differing_bits = np.flatnonzero(model.codes[0] != model.codes[1])
    tied_margins = model.codes[:1].astype(float)
    tied_margins[0, differing_bits[:2]] *= -1
    for unreliable_bits, expected_class in (
        (differing_bits[:2], 0),
        (differing_bits[2:], 1),
    ):
        reliability = np.ones(model.codes.shape)
        reliability[:, unreliable_bits] = 0.5
        distances = replace(model, reliability=reliability).distances(tied_margins)
        assert distances[0, :2].argmin() == expected_class


def test_margins_are_independent_of_other_texts_in_batch(model):
    batch_margins, _ = model.margins(pa.array(["ß", "", "the ones", None, "?ña"]))
    individual_margins = [
        model.margins(pa.array([text]))[0][0] for text in ("the ones", "?ña")
    ]
    np.testing.assert_allclose(batch_margins[[2, 4]], individual_margins)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 %!", "γειά σου κόσμε", "thering oned"]
    flags = [
        (pred.lang == "und", pred.ambiguous, pred.rejected)
        for pred in predict_languages(spark, model, texts)
    ]
    assert flags == [
        *[(True, False, True)] * 3,
        (False, True, True),
        (False, False, False),
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (4, texts[4])])
    identified_docs = drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns
    assert_same_rows(identified_docs.select("doc_id"), [(4,), (4,)])


def test_handles_single_language_and_empty_training_sets(spark):
    (single_pred,) = predict_languages(spark, fit(spark, [("abc", "solo")]), ["xyz"])
    (empty_pred,) = predict_languages(spark, fit(spark, []), ["xyz"])
    assert (
        single_pred.lang,
        single_pred.score,
        empty_pred.lang,
        empty_pred.rejected,
    ) == ("solo", 1, "und", False)


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = dict(docs["doc_id", "lang"].collect())
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_label = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_languages(spark, tmp_path).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
