"""License scanning by ordered signature rules, in built-in functions and without a shuffle.

A set lookup finds the few words of a text that are keywords, and only the rules of that keyword are
tried there. Overlapping detections are then resolved by priority and containment. A signature has a
bounded length, so the work is linear in a text's length however many detections it holds.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.llm.documents import select_id_and_text
from sirengrid.llm.license_rules import CONFIDENCE, MAX_SIGNATURE_WORDS, RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The only characters besides A to Z whose lower case has an ASCII letter.
_ASCII_LOOKALIKES = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
_RULE_SCHEMA = (
    "struct<position: int, label: string, priority: int, confidence: double, "
    "pattern: string, regex: string>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: `doc_id`, `n_words`, `detections`, `licenses` and `score`.

    A word is a run of digits, letters and non-ASCII characters. Each detection has its rule's
    `pattern`, `label`, `priority` and `confidence`, its `start` and exclusive `end` in words from
    0, and whether it is `suppressed`: by an overlapping detection of higher priority, by one of the
    same priority that contains it, or by an earlier rule on the very same words. `licenses` are the
    sorted labels of the rest, and `score` is their highest confidence, or 0. A null text is empty.
    """
    by_keyword = _index_rules_by_keyword(rules)
    gated = from_json(
        lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    words, places = col("words"), col("places")

    def detect_at(start: Column) -> Column:
        ahead = array_join(F.slice(words, start + 1, MAX_SIGNATURE_WORDS), " ")
        matches = transform(
            gated[words[start]], lambda rule: _match_rule(rule, ahead, start)
        )
        return F.filter(matches, lambda match: match["end"] > start)

    def resolve(detections: Column, index: Column) -> Column:
        first = greatest(index + 1 - MAX_SIGNATURE_WORDS, lit(1))
        nearby = flatten(F.slice(places, first, 2 * MAX_SIGNATURE_WORDS + 1))
        return transform(
            detections,
            lambda own: own.withField(
                "suppressed", exists(nearby, lambda other: _suppresses(other, own))
            ),
        )

    keyword_starts = transform(
        words, lambda word, at: when(word.isin(list(by_keyword)), at)
    )
    detected = transform(array_compact(keyword_starts), detect_at)
    scanned = select_id_and_text(docs, id_column, text_column).withColumn(
        "words", _tokenize(col("text"))
    )
    scanned = with_columns_once(
        scanned,
        n_words=size(words).cast("bigint"),
        places=F.filter(detected, lambda found: size(found) > 0),
    )
    scanned = scanned.withColumn("detections", flatten(transform(places, resolve)))
    standing = F.filter(
        "detections", lambda each: ~each["suppressed"] & each["label"].isNotNull()
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "detections",
        sort_array(array_distinct(standing["label"])).alias("licenses"),
        coalesce(array_max(standing["confidence"]), lit(0.0)).alias("score"),
    )


def _index_rules_by_keyword(rules: Sequence[Rule]) -> dict[str, list[dict]]:
    by_keyword = defaultdict(list)
    for position, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword[keyword].append(
                {
                    "position": position,
                    "label": rule.label,
                    "priority": rule.evidence,
                    "confidence": CONFIDENCE[rule.evidence],
                    "pattern": rule.pattern,
                    "regex": rule.regex,
                }
            )
    return by_keyword


def _tokenize(text: Column) -> Column:
    """A text's words, in which no character but A to Z has turned into a to z."""
    text = coalesce(text, lit(""))
    for lookalike in _ASCII_LOOKALIKES:
        text = replace(text, lit(lookalike), lit("\N{REPLACEMENT CHARACTER}"))
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _match_rule(rule: Column, ahead: Column, start: Column) -> Column:
    """A rule's detection in the words ahead, which is empty if the rule does not match."""
    matched = call_function("regexp_extract", ahead, rule["regex"], lit(0))
    return struct(
        start.alias("start"),
        (start + regexp_count(matched, lit("[^ ]+"))).alias("end"),
        *(
            rule[name].alias(name)
            for name in ("label", "priority", "confidence", "pattern")
        ),
        rule["position"].alias("rule"),
    )


def _suppresses(other: Column, own: Column) -> Column:
    overlaps = (other["start"] < own["end"]) & (own["start"] < other["end"])
    contains = (other["start"] <= own["start"]) & (own["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > own["end"] - own["start"]
    wins_tie = contains & (is_longer | (other["rule"] < own["rule"]))
    is_tie = other["priority"] == own["priority"]
    return overlaps & ((other["priority"] > own["priority"]) | (is_tie & wins_tie))
