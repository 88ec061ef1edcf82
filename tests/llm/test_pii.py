"""Tests for PII pattern matching, CRF inference and accuracy on held-out sentences.

All addresses, numbers, names and keys in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sirengrid.llm.pii import fit_pii_model, predict_spans, detect_pii, redact_pii
from sirengrid.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_example,
    generate_examples,
)
from sirengrid.llm.pii_patterns import find_pattern_spans
from sirengrid.llm.queries import personal_data
from sirengrid.llm.segment_crf import Run, Segment, SegmentCRF
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows

MASKING_CASES = {
    "🙂 mail a.b@c.example or 10.0.0.255.": "🙂 mail [EMAIL] or [IP].",
    "pay 4111 1111 1111 1111, not 4111-1111-1111-1112 now": "pay [CARD], not [CARD] now",
    "call +1 (202) 555-0100 or (202) 555-0101 today": "call [PHONE] or [PHONE] today",
    "ask Dr. Ann Example at 12 Made Street about it": "ask Dr. [NAME] at [ADDRESS] about it",
    f'token = "{"0a1b2c3d" * 5}" and SSN 000-12-3456': 'token = "[SECRET]" and SSN [NATIONAL_ID]',
    "write jo [at] made [dot] example": "write [EMAIL]",
}
NON_PII_TEXTS = [
    *(
        "Version 2.0 of 1999 costs $1,250,000 on 2020-01-05 at 10:30.",
        "see page 12 of Part 3",
    ),
    *("999.1.700.1", f"commit {'0a1b2c3d' * 5}", "No digits at All", "", None),
]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_examples(spark))


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "a@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.2",
    ".255",
    ".256",
    "0000",
    "é",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_crf_decoding_and_gradient_match_brute_force():
    rng, n_tokens = np.random.default_rng(16), 5
    spans = [
        (start, end) for end in range(1, 6) for start in range(max(end - 3, 0), end)
    ]
    run = Run(n_tokens, [Segment(*span, [str(span), "bias"]) for span in spans])
    features = [*map(str, spans), "bias", "after=0", "after=1", "after=2"]
    crf = SegmentCRF(3, {feature: rng.normal(size=3) for feature in features})

    def enumerate_labellings(start=0, previous_label=0):
        transitions = crf.weights[f"after={previous_label}"]
        if start == n_tokens:
            yield transitions[0], []
            return
        yield from (
            (transitions[0] + score, rest)
            for score, rest in enumerate_labellings(start + 1)
        )
        for span, label in (
            (s, label) for s in spans if s[0] == start for label in (1, 2)
        ):
            segment_score = (
                transitions + crf.weights[str(span)] + crf.weights["bias"]
            )[label]
            for score, rest in enumerate_labellings(span[1], label):
                yield segment_score + score, [(*span, label), *rest]

    def log_likelihood(entities):
        scores = {
            tuple(labelling): score for score, labelling in enumerate_labellings()
        }
        return scores[tuple(entities)] - np.logaddexp.reduce(list(scores.values()))

    assert crf.decode(run) == max(enumerate_labellings())[1]
    gold_entities = [(0, 2, 1), (2, 3, 2)]
    gradient = crf.gradient(run, gold_entities)
    baseline = log_likelihood(gold_entities)
    for feature, label in (
        ("bias", 1),
        ("(0, 2)", 1),
        ("after=1", 2),
        ("after=0", 0),
        ("after=2", 0),
    ):
        crf.weights[feature][label] += 1e-6
        numerical_gradient = (log_likelihood(gold_entities) - baseline) / 1e-6
        crf.weights[feature][label] -= 1e-6
        assert gradient[feature][label] == pytest.approx(numerical_gradient, abs=1e-4)


def test_exact_span_precision_and_recall_on_held_out_sentences(model):
    rng = random.Random("unseen")
    n_correct = 0
    n_predicted = 0
    n_gold = 0
    for text, gold_spans in (generate_example(rng) for _ in range(2000)):
        predicted_spans = set(predict_spans(model, text))
        n_correct += len(predicted_spans & set(gold_spans))
        n_predicted = n_predicted + len(predicted_spans)
        n_gold = n_gold + len(gold_spans)
    assert n_correct / n_predicted > 0.95 and n_correct / n_gold > 0.95


def test_redacts_pii_and_preserves_other_text(spark, model):
    docs_df = create_documents_df(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS]))
    redacted_df = docs_df.select("doc_id", redact_pii(spark, model, col("text")))
    assert_same_rows(redacted_df, enumerate([*MASKING_CASES.values(), *NON_PII_TEXTS]))


def test_redacts_names_secrets_and_addresses_without_requiring_digits_or_capitals(
    spark, model
):
    cases = {
        "Contact John Smith": "Contact [NAME]",
        "ask DR. SMITH about it": "ask DR. [NAME] about it",
        "password: correcthorse": "password: [SECRET]",
        "lives at 12 rue de la Paix": "lives at [ADDRESS]",
    }
    non_pii_texts = [
        "the key to the secret garden",
        "a password is required",
        "the Apache License",
    ]
    docs_df = create_documents_df(spark, enumerate([*cases, *non_pii_texts]))
    redacted_df = docs_df.select("doc_id", redact_pii(spark, model, col("text")))
    assert_same_rows(redacted_df, enumerate([*cases.values(), *non_pii_texts]))


def test_learns_names_without_context_cues_from_custom_examples(spark):
    names = [f"Ann{'e' * (n % 3)} Made{'up' * n}" for n in range(30)]
    rows = [(f"we met {name} there", [("name", 7, 7 + len(name))]) for name in names]
    custom_model = fit_pii_model(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), n_shards=1
    )
    docs_df = create_documents_df(spark, [(1, "we met Émile Ångström there")])
    redacted_df = docs_df.select(redact_pii(spark, custom_model, col("text")))
    assert_same_rows(redacted_df, [("we met [NAME] there",)])


def test_detects_pii_after_long_repetitive_text_in_linear_time(spark, model):
    prefixes = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 3000,
        "+1" + " " * 300_000,
        "a." * 100_000,
    ]
    docs_df = create_documents_df(
        spark, [(None, f"{prefix}\n; mail a@b.example") for prefix in prefixes]
    )
    rows = docs_df.select(
        F.length("text"), detect_pii(spark, model, col("text"))
    ).collect()
    assert all(("email", length - 11, length, True) in spans for length, spans in rows)


def test_untrained_model_redacts_only_pattern_matches(spark):
    untrained_model = fit_pii_model(generate_examples(spark, 0))
    redacted_col = redact_pii(spark, untrained_model, col("text"))
    assert_same_rows(
        create_documents_df(spark, [(1, "Dr. Who a@b.c")]).select(redacted_col),
        [("Dr. Who [EMAIL]",)],
    )
    assert create_documents_df(spark, []).select(redacted_col).isEmpty()


def test_job_preserves_pattern_spans_and_adds_model_spans(spark, sample_dir):
    texts_by_id = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    rows = personal_data(spark, sample_dir).collect()
    n_added = 0
    for doc_id, *counts, digest, spans in rows:
        expected = [
            ":".join(map(str, span))
            for span in find_reference_spans(texts_by_id.pop(doc_id))
        ]
        pii_types = ("email", "ip", "card", "phone")
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in pii_types
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
        n_added += spans.count(":") // 2 - len(expected)
    assert n_added > 0 and not texts_by_id
