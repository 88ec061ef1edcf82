"""Tests for license rules: detection, suppression and recall of the keyword prefilter."""

import random
import re

from sirengrid.llm.license_rules import RULES
from sirengrid.llm.licenses import scan_licenses
from sirengrid.llm.queries import license_scan
from tests.llm.corpus import assert_matches_corpus_reference, create_documents_df
from tests.support import assert_same_rows, get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "CC BY-NC-SA 4.0 and CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy": [
        "mit"
    ],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "TOUS DROITS RÉSERVÉS": ["proprietary"],
    "This is not licensed under the MIT License": [],
    "compatible with the Apache License; ISC license": ["isc"],
    "submit license, mit licenses, émit license, MİT license": [],
    "": [],
    None: [],
}


def test_overlapping_matches_resolve_to_most_specific_rule(spark):
    result = scan_licenses(create_documents_df(spark, enumerate(NOTICES)))
    assert_same_rows(result.select("doc_id", "licenses"), enumerate(NOTICES.values()))
    assert all((row.score > 0) == bool(row.licenses) for row in result.collect())


def test_prefiltered_scan_matches_brute_force_scan(spark):
    rng = random.Random(3)
    phrases = [re.findall("[a-z0-9]+", text.lower()) for text in NOTICES if text]
    words = [w for _ in range(300) for w in rng.choice(phrases)[rng.randrange(2) :]]
    patterns = [re.compile(rule.regex) for rule in RULES]
    hits = [
        (start, start + len(match[0].split()), RULES[rule_index].evidence, rule_index)
        for start in range(len(words))
        for rule_index, pattern in enumerate(patterns)
        if (match := pattern.match(" ".join(words[start : start + 40])))
    ]

    def suppresses(other, hit):
        if other[2] != hit[2]:
            return other[2] > hit[2] and other[0] < hit[1] and hit[0] < other[1]
        contains = other[0] <= hit[0] and hit[1] <= other[1]
        return contains and (other[:2] != hit[:2] or other[3] < hit[3])

    expected = [
        (*hit[:2], hit[3], any(suppresses(other, hit) for other in hits))
        for hit in hits
    ]
    (row,) = scan_licenses(create_documents_df(spark, [(1, "-".join(words))])).collect()
    assert_same_rows(
        [(d.start, d.end, d.rule, d.suppressed) for d in row.detections], expected
    )


def test_counts_base_matches_when_suppressed_and_in_very_long_text(spark, tmp_path):
    rows = [
        (1, "é CC_BY-nc; not released under the MIT\nlicense"),
        (2, "x cc by " * 20_000),
    ]
    rows += [(None, None), (None, None)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 10, 2, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.75),
        (2, 60_000, 20_000, 1, 59_998, "cc-by", "cc-by", 0.5),
        *[(None, 0, 0, None, None, "", "", 0.0)] * 2,
    ]
    assert_same_rows(license_scan(spark, tmp_path), expected)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result = license_scan(spark, sample_dir)
    plan = get_physical_plan(result)
    assert not re.search("Python|Arrow|Exchange|from_json", plan)
    assert plan.count("lower(") == 1
    assert_matches_corpus_reference(result, "license_scan", sample_dir)
