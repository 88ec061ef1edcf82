"""Tests that verbatim and paraphrased benchmark leaks are detected and clean documents are not flagged."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sirengrid.llm.decontamination import (
    ContaminationSettings,
    Phrase,
    drop_contaminated,
    detect_contamination,
)
from sirengrid.llm.latent import fit_latent_space, split_passages
from sirengrid.llm.queries import benchmark_leaks
from sirengrid.llm.words import plain_words
from sirengrid.runtime import create_small_dataframe
from tests.llm.corpus import create_documents_df, generate_text, perturb_text
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_detects_verbatim_paraphrased_and_partial_leaks_across_blocks(spark):
    rng = random.Random(11)
    items = [generate_text(rng, rng.randint(12, 70)) for _ in range(60)] + [
        generate_text(rng, 400)
    ]
    leaks = [(n, item.upper().replace(" ", ", ")) for n, item in enumerate(items)]
    leaks += [
        (n, perturb_text(rng, item, len(item.split()) // 5))
        for n, item in enumerate(items)
    ]
    leaks.append((60, " ".join(items[60].split()[100:160])))
    clean_texts = [
        " ".join(rng.sample(item.split(), 12)) for item in items if item.count(" ") > 40
    ]
    clean_texts += [" ".join(item.split()[:4]) for item in items] + [""] * 100
    cases = [([item_id], text) for item_id, text in leaks] + [
        ([], text) for text in clean_texts
    ]
    rows = [
        (
            n,
            f"{generate_text(rng, 7 * n % 150 if n else 100_000)} {text} {generate_text(rng, n % 50)}",
        )
        for n, (_, text) in enumerate(cases)
    ]
    benchmark = create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    result = detect_contamination(
        create_documents_df(spark, rows),
        benchmark,
        ContaminationSettings(block_bytes=10_000),
    )
    expected = [(n, bool(ids), ids) for n, (ids, _) in enumerate(cases)]
    assert_same_rows(
        result.select("doc_id", "contaminated", "matches.item_id"), expected
    )


def test_detects_short_items_from_large_benchmark_in_repetitive_text(spark):
    rng = random.Random(20)
    items = [generate_text(rng, 6 + n % 19) for n in range(600)]
    # Synthetic filler: one word, repeated before and after each item.
    fillers = [f"{generate_text(rng, 1)} " for _ in items]
    texts = [
        f"{fillers[n] * (n % 47)}{item} {fillers[n] * 30}"
        for n, item in enumerate(items)
    ]
    benchmark = create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    rows = detect_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark
    ).collect()
    n_detected = sum(
        (row.doc_id, 1.0) in [match[:2] for match in row.matches] for row in rows
    )
    assert n_detected == len(items)


def test_flags_13_gram_overlap_unless_all_words_are_common(spark):
    rng = random.Random(21)
    items = [[f"item{n}word{pos}" for pos in range(55)] for n in range(43)]
    common_text = " ".join(f"usual{n}" for n in range(14))
    ngrams = [
        " ".join(item[n : n + size])
        for size in (13, 12)
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(rng, n)} {ngram} {generate_text(rng, 40)} {common_text}"
        for n, ngram in enumerate(ngrams)
    ]
    questions = [
        *map(" ".join, items),
        " ".join([common_text, *(f"rare{n}" for n in range(40))]),
    ]
    benchmark = create_small_dataframe(spark, enumerate(questions), ITEMS_SCHEMA)
    contaminated = detect_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark
    ).filter("contaminated")
    leaks = sorted(
        map(tuple, contaminated.select("doc_id", "matches.item_id").collect())
    )
    assert leaks == [(n, [n]) for n in range(43)]


def test_detects_items_in_scripts_without_spaces(spark):
    # The questions and the surrounding sentences are synthetic.
    items = [
        "一列火车每小时行驶六十公里三小时后走了多远",
        "りんごが五つあり二つ食べると残りはいくつですか",
    ]
    rows = [
        (0, f"老师问{items[0]}大家都会"),
        (1, f"先生は{items[1]}と聞いた"),
        (2, "今天的火车很准时"),
    ]
    clean_docs = drop_contaminated(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert [row.doc_id for row in clean_docs.collect()] == [2]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = random.Random(12)
    question = " ".join(f"term{n}" for n in range(28))
    paraphrase = perturb_text(rng, question, 13)
    rows = [
        (1, f"{paraphrase} So it is: Blue Whale"),
        (2, f"{paraphrase} So it is: blue"),
        (3, "blue whale"),
    ]
    rows += [(n, generate_text(rng, 50)) for n in range(4, 60)]
    benchmark = create_small_dataframe(
        spark, [(7, question, "blue whale")], f"{ITEMS_SCHEMA}, solution string"
    )
    result = detect_contamination(
        create_documents_df(spark, rows), benchmark, answer_column="solution"
    )
    leaks = result.filter("contaminated").select(
        "doc_id", "matches.overlap", "matches.has_answer"
    )
    assert_same_rows(leaks, [(1, [15 / 28], [True])])


def test_handles_null_empty_and_duplicate_rows_in_both_inputs(spark):
    item = "one two three four five six seven"
    docs = create_documents_df(
        spark, [(1, item), (1, item), (1, "yes"), (None, item), (2, None), (3, "")]
    )
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "yes")]
    benchmark = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    expected_counts = [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0)]
    assert_same_rows(
        detect_contamination(docs, benchmark).select("doc_id", "n_items"),
        expected_counts,
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [(1, "yes"), (2, None), (3, "")]
    )


def test_handles_empty_tables(spark):
    empty_docs = create_documents_df(spark, [])
    empty_benchmark = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    assert detect_contamination(empty_docs, empty_benchmark).isEmpty()
    assert_same_rows(
        detect_contamination(create_documents_df(spark, [(1, "a b")]), empty_benchmark),
        [(1, False, 0, [])],
    )


def test_distributed_svd_finds_leading_subspace(spark):
    rng = random.Random(13)
    topics = [[f"topic{topic}word{n}" for n in range(12)] for topic in range(8)]
    texts = [
        " ".join(rng.choices(topics[n % 8], k=rng.randint(5, 90))) for n in range(200)
    ]
    corpus = create_documents_df(spark, enumerate(texts))
    space = fit_latent_space(
        corpus, create_documents_df(spark, []), rank=8, power_iterations=2
    )

    passages = split_passages(plain_words(pa.array(texts)))
    tfidf = np.zeros((len(passages.first), len(space.vectors)))
    for row, first_block in zip(tfidf, passages.first, strict=True):
        slots = passages.blocks[first_block : first_block + 2].ravel()
        np.add.at(row, space.term_of[slots], space.idf[slots])
    singular_values = np.linalg.svd(tfidf, compute_uv=False)[:8]
    np.testing.assert_allclose(
        np.linalg.norm(space.project(passages), axis=0), singular_values, rtol=1e-3
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for pos, word in enumerate(words):
            row.append(
                max(row[pos], prev_row[pos + 1], prev_row[pos] + (word == pattern_word))
            )
    assert Phrase(np.array(pattern), np.empty(0)).n_in_order(words) == row[-1]


def test_job_finds_all_verbatim_leaks_and_only_high_overlap_matches(spark, sample_dir):
    docs, items = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    rows = benchmark_leaks(spark, sample_dir).collect()
    overlap_by_pair = {
        (row.doc_id, match.item_id): match.overlap
        for row in rows
        for match in row.matches
    }
    assert (
        len(rows) == len(docs)
        and verbatim_pairs
        and verbatim_pairs <= set(overlap_by_pair)
    )
    assert min(overlap_by_pair.values()) > 0.8
