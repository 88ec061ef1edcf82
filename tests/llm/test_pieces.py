"""Lattice and chunked encoding match SentencePiece token IDs and decode back to the input."""

import random
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from sirengrid.llm.piece_lattice import load_model
from sirengrid.llm.pieces import (
    decode_tokens,
    default_model_path,
    encode_documents,
    max_plus,
)
from sirengrid.llm.queries import piece_encoding
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text
from tests.support import assert_same_rows

MODEL_PROTO = Path(default_model_path().removeprefix("file://")).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)
# Appending this protobuf field sets the model type to unigram without changing the vocabulary.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


def generate_edge_case_texts():
    rng = random.Random(5)
    return [
        *(generate_text(rng, 300, language) for language in SYLLABLES),
        generate_text(rng, 200).replace(" ", ""),
        "".join(
            rng.choices(
                ["  ", " ", "\n", "the", "=", "--", "🙂", "𓀀", "漢", "\0"], k=500
            )
        ),
        *(" " * 333, "a" * 401, "=" * 257, "internationalization" * 20, " x", "x", ""),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text("ther ing\n=-▁é", max_size=60), min_size=1, max_size=4)
)
def test_best_lattice_path_matches_bpe_merges(texts):
    model = load_model(MODEL_PROTO)
    pieces = model.encode(list(map(model.normalize, texts)))
    actual_ids = [ids.tolist() for ids in np.split(pieces.ids, pieces.offsets[1:-1])]
    assert actual_ids == REFERENCE_TOKENIZER.encode(texts)
    assert model.decode(pieces) == [text.replace("▁", " ") for text in texts]


def test_chunked_encoding_matches_full_text_encoding(spark):
    rows = [
        *enumerate(generate_edge_case_texts()),
        (None, "no id " * 30),
        (99, None),
        (98, "a▁b"),
    ]
    rows += rows[:2]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), chunk_chars=64, fan_in=3
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), doc_id != 98)
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.drop("n_tokens"), expected)


def test_chunked_unigram_encoding_finds_highest_scoring_path(spark, tmp_path):
    (model_path := tmp_path / "unigram.model").write_bytes(
        MODEL_PROTO + UNIGRAM_TYPE_OVERRIDE
    )
    rng = random.Random(6)
    texts = [
        generate_text(rng, 150),
        generate_text(rng, 150).replace(" ", ""),
        "short text",
    ]
    piece_scores = {
        REFERENCE_TOKENIZER.id_to_piece(n): REFERENCE_TOKENIZER.get_score(n)
        for n in range(len(REFERENCE_TOKENIZER))
    }
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)),
        model_path,
        chunk_chars=70,
        fan_in=2,
    )
    for doc_id, _, token_ids, round_trip in encoded_df.collect():
        text, best_scores = REFERENCE_TOKENIZER.normalize(texts[doc_id]), [0]
        for end in range(1, len(text) + 1):
            starts = range(max(end - 16, 0), end)
            best_scores.append(
                max(
                    best_scores[i] + piece_scores.get(text[i:end], -np.inf)
                    for i in starts
                )
            )
        assert (
            round_trip
            and sum(REFERENCE_TOKENIZER.get_score(token_ids)) == best_scores[-1]
        )


def test_max_plus_product_is_associative():
    a, b, c = (np.random.default_rng(n).integers(-9, 9, (n, n + 1)) for n in (2, 3, 4))
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


def test_decoding_handles_special_null_and_invalid_ids(spark):
    token_ids = [
        [1, *REFERENCE_TOKENIZER.encode(" héllo\n𓀀"), 2],
        [],
        None,
        [None],
        [10**6],
    ]
    tokens_df = create_small_dataframe(spark, zip(token_ids), "ids array<int>")
    unknown_text = REFERENCE_TOKENIZER.decode([0]).removeprefix(" ")
    expected = [" héllo\n𓀀", "", None, unknown_text, unknown_text]
    assert_same_rows(tokens_df.select(decode_tokens(spark, col("ids"))), zip(expected))


def test_empty_input_returns_no_tokens(spark):
    assert encode_documents(create_documents_df(spark, [])).isEmpty()


def test_job_matches_sentencepiece_and_round_trips_all_documents(spark, sample_dir):
    texts_by_id = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    encoded_df = piece_encoding(spark, sample_dir)
    rows = encoded_df.withColumn(
        "text", decode_tokens(spark, col("token_ids"))
    ).collect()
    assert {row.doc_id: row.text for row in rows} == texts_by_id
    assert all(
        row.round_trip and row.token_ids == REFERENCE_TOKENIZER.encode(row.text)
        for row in rows
    )
