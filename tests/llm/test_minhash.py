"""Near-duplicate groups match the connected components of a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from sirengrid.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sirengrid.llm.queries import near_duplicates
from sirengrid.llm.shingles import compute_min_collisions
from sirengrid.runtime import BROADCAST_LIMIT
from tests.llm.corpus import (
    assert_matches_corpus_reference,
    create_documents_df,
    generate_text,
    perturb_text,
)
from tests.support import assert_same_rows, settings


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in map(str.split, texts)
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def test_chained_loose_and_skewed_groups_match_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    hot_text = generate_text(rng, 150)
    loose_text = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(perturb_text(rng, chain[-1], 2))
    shared_prefix = generate_text(rng, 20)
    texts = [
        *(perturb_text(rng, hot_text, rng.randint(0, 2)) for _ in range(200)),
        *(perturb_text(rng, loose_text, rng.randint(1, 3)) for _ in range(80)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 9))}"
            for _ in range(80)
        ),
        *(generate_text(rng, 60) for _ in range(100)),
        *chain,
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, 4)
    assert 100 < sum(is_representative for *_, is_representative in expected) < 300
    with settings(
        spark, {BROADCAST_LIMIT.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        docs_df = create_documents_df(spark, enumerate(texts))
        assert_same_rows(
            find_near_duplicate_groups(docs_df, MinHash(4, block_docs=16)), expected
        )


def test_applies_exact_similarity_threshold_and_handles_edge_cases(spark):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        *((1, "a b c d e f g h"), (2, "A  b\tc\nd e f g")),
        *((3, "p q r s t u v"), (4, "p q r s t u")),
        *(
            (5, None),
            (6, ""),
            (7, " \n"),
            (8, "hi"),
            (9, "HI"),
            (9, "HI"),
            (None, "hi"),
        ),
        *(
            (10, "É"),
            (11, "é"),
            (-(2**63), long_text),
            (2**63 - 1, f"{long_text} more"),
        ),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHash(shingle_words=4)
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 8),
        (9, 8),
    ]
    expected += [
        (None, None),
        (10, 10),
        (11, 11),
        (-(2**63), -(2**63)),
        (2**63 - 1, -(2**63)),
    ]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)


def test_deduplication_removes_identical_rows_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a b"), (3, None), (None, "a b")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("miss_chance", "expected"), [(0.05, 1), (0.0625, 1), (0.32, 2), (0.7, 3)]
)
def test_collision_threshold_matches_binomial_tail(miss_chance, expected):
    assert compute_min_collisions(4, 0.5, miss_chance) == expected


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_reference(
        near_duplicates(spark, sample_dir), "near_duplicates", sample_dir
    )
