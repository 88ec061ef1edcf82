"""Candidate segment generation and segment-level feature extraction for PII detection.

An entity spans at most `MAX_ENTITY_TOKENS` tokens on one line and must contain an anchor: a token
that has a digit or an @, follows a cue word, or is one of several consecutive capitalized words.
Other lowercase words may appear inside an entity, but not at its boundaries. All remaining text is
labelled as outside, so the CRF decomposes into short independent runs, and plain prose costs only
a single scan for anchors.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

from sirengrid.llm.pii_patterns import (
    extract_digits,
    iban_remainder,
    find_pattern_spans,
)
from sirengrid.llm.segment_crf import Run, Segment

MAX_ENTITY_TOKENS = 8

# Cue words that precede a person's name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sr",
    "Sra",
    "Name",
)
SALUTATIONS = ("contact", "dear")
NAME_CUES = (*(title.lower() for title in TITLES), *SALUTATIONS)
# Cue words that precede a secret. They also match as identifier suffixes, as in "api_key".
SECRET_CUES = (
    "password",
    "passphrase",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "bearer",
)

_CAPITALS = "".join(filter(str.isupper, map(chr, range(2**16))))
ANCHOR_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]|(?:\b|_)(?i:{'|'.join(NAME_CUES + SECRET_CUES)})\b"
    rf"|[{_CAPITALS}][^\s{_CAPITALS}]* [{_CAPITALS}]"
)

_CONTEXT_CHARS = 100
_ANCHOR_REGEX = re.compile(ANCHOR_PATTERN)
_SPACE = re.compile(r"\s|\Z")
_CORE = r"[^\W_](?:[\w.@%+:/()\[\]-]*[^\W_])?"
# A prefix such as "tel:" is a separate token, but a group in a hexadecimal address is not.
_TOKEN = re.compile(
    rf"[A-Za-z]*[G-Zg-z](?=:[^/])|[+(]?{_CORE}(?: [\[(](?:at|dot)[\])] {_CORE})*"
)
_ANCHOR_TOKEN = re.compile(r"[0-9@]|[\[(]at[\])]")
_TOKEN_SEPARATOR = re.compile(r"\)? (?:[-/] )?")
_NON_PUNCTUATION = re.compile(r"[\w\s]")
_SHAPE_RUNS = re.compile(r"(.)\1*", re.DOTALL)
_IBAN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_FORMAT_PATTERNS = {
    "hex": re.compile("[0-9a-fA-F]{20,}"),
    "opaque": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[\w+/-]{20,}"),
    "colon_groups": re.compile("(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}"),
    "spelled_at": re.compile(r".*[\[(]at[\])].*"),
}
# Maximum characters used for a word shape; format features distinguish longer segments.
_SHAPE_CHARS = 64


def find_candidate_runs(text: str) -> Iterator[tuple[list[tuple[int, int]], Run]]:
    """Yield (token offsets, run) for each run of tokens that may contain an entity."""
    for start, end in _find_context_windows(text):
        tokens = list(_TOKEN.finditer(text, start, end))
        words = ["", "", *(token[0] for token in tokens), ""]
        is_anchor = [_is_anchor(*words[i : i + 3]) for i in range(len(tokens))]
        is_capitalized = [token[0][0].isupper() for token in tokens]
        spans = [token.span() for token in tokens]
        for i in range(1, len(tokens)):
            if (
                is_capitalized[i - 1]
                and is_capitalized[i]
                and _is_joined(text, spans, i)
            ):
                is_anchor[i - 1] = is_anchor[i] = True
        candidate_mask = _mark_candidate_tokens(
            text, spans, list(map(max, is_anchor, is_capitalized))
        )
        for is_candidate, indices in groupby(
            range(len(tokens)), candidate_mask.__getitem__
        ):
            first, *rest = indices
            stop = first + len(rest) + 1
            if is_candidate and any(is_anchor[first:stop]):
                run_spans = spans[first:stop]
                segments = _generate_segments(
                    text, run_spans, words[first : stop + 3], is_anchor[first:stop]
                )
                yield run_spans, Run(len(run_spans), segments)


def _find_context_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping windows around all anchors, aligned to whitespace."""
    start = end = 0
    for anchor in _ANCHOR_REGEX.finditer(text):
        if anchor.start() - _CONTEXT_CHARS > end:
            if end:
                yield start, end
            start = max(text.rfind(" ", end, anchor.start() - _CONTEXT_CHARS), end)
        if anchor.end() + _CONTEXT_CHARS > end:
            end = _SPACE.search(text, anchor.end() + _CONTEXT_CHARS).start()
    if end:
        yield start, end


def _is_anchor(prev2_word: str, prev_word: str, word: str) -> bool:
    prev2_word = prev2_word.lower()
    prev_word = prev_word.lower()
    has_name_cue = prev_word in NAME_CUES or (prev2_word, prev_word) == ("name", "is")
    cue = prev2_word if prev_word == "is" else prev_word
    has_secret_cue = cue.replace("-", "_").rpartition("_")[2] in SECRET_CUES
    return (
        bool(_ANCHOR_TOKEN.search(word))
        or has_secret_cue
        or (has_name_cue and word[0].isupper())
    )


def _classify_name_cue(prev2_word: str, prev_word: str, word: str) -> str:
    """Classify the name cue preceding `word` as "title", "phrase" or "" (no cue).

    Title matching is case-sensitive, so the "ms" in "5 ms" is not treated as a title.
    """
    if prev_word in TITLES or (
        (prev_word + word).isupper() and prev_word.title() in TITLES
    ):
        return "title"
    has_cue_phrase = (
        prev_word.lower() in SALUTATIONS
        or f"{prev2_word} {prev_word}".lower() == "name is"
    )
    return "phrase" if has_cue_phrase else ""


def _mark_candidate_tokens(
    text: str, spans: list[tuple[int, int]], boundary_mask: list[bool]
) -> list[bool]:
    """Mark possible entity boundaries, and the tokens between two that fit in a single entity."""
    candidate_mask = boundary_mask.copy()
    for left, right in pairwise(
        i for i, is_boundary in enumerate(boundary_mask) if is_boundary
    ):
        if 1 < right - left < MAX_ENTITY_TOKENS and all(
            _is_joined(text, spans, i + 1) for i in range(left, right)
        ):
            candidate_mask[left:right] = [True] * (right - left)
    return candidate_mask


def _generate_segments(
    text: str, spans: list[tuple[int, int]], words: list[str], is_anchor: list[bool]
) -> Iterator[Segment]:
    """Yield a run's candidate segments and their features, ordered by end position.

    `words` includes two context words before the run and one after it.
    """
    boundary_mask = [
        anchor or words[i + 2][0].isupper() for i, anchor in enumerate(is_anchor)
    ]
    name_cues = [_classify_name_cue(*words[i : i + 3]) for i in range(len(spans))]
    words = [
        _word_shape(word)[1] if _ANCHOR_TOKEN.search(word) else word.lower()
        for word in words
    ]
    joined = [_is_joined(text, spans, i) for i in range(len(spans) + 1)]
    is_continuation = [
        is_joined and boundary_mask[i - 1] and boundary_mask[i]
        for i, is_joined in enumerate(joined)
    ]
    for end in range(1, len(spans) + 1):
        for start in range(end - 1, max(end - MAX_ENTITY_TOKENS, 0) - 1, -1):
            if (
                boundary_mask[start]
                and boundary_mask[end - 1]
                and any(is_anchor[start:end])
            ):
                char_start = spans[start][0]
                char_end = spans[end - 1][1]
                leading_punct = _NON_PUNCTUATION.sub(
                    "", text[max(char_start - 3, 0) : char_start]
                )
                context_features = [
                    f"tokens={end - start}",
                    f"earlier={words[start]}",
                    f"previous={words[start + 1]}",
                    f"first={words[start + 2]}",
                    f"last={words[end + 1]}",
                    f"next={words[end + 2]}",
                    f"lead={leading_punct}",
                    f"continues={is_continuation[start]},{is_continuation[end]}",
                    f"cue={words[start + 1]},{leading_punct}",
                    f"announced={name_cues[start]},{leading_punct}",
                    f"is_announced={bool(name_cues[start])},{text[char_start].isupper()}",
                ]
                inner_features = [
                    f"inner={words[i + 2]}"
                    for i in range(start, end)
                    if not boundary_mask[i]
                ]
                if inner_features:
                    context_features += ["has_inner", *inner_features]
                yield Segment(
                    start,
                    end,
                    context_features
                    + _extract_content_features(text[char_start:char_end]),
                )
            if not joined[start]:
                break


def _is_joined(text: str, spans: list[tuple[int, int]], index: int) -> bool:
    """Return whether the token at `index` can belong to the same entity as the previous token."""
    if not 0 < index < len(spans):
        return False
    return bool(_TOKEN_SEPARATOR.fullmatch(text, spans[index - 1][1], spans[index][0]))


def _word_shape(content: str) -> tuple[str, str]:
    """Return the fine and coarse word shapes. Only the fine shape preserves digit run lengths."""
    char_classes = "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in content[:_SHAPE_CHARS]
    )
    runs = [run[0] for run in _SHAPE_RUNS.finditer(char_classes)]
    fine_shape = "".join(run if run[0] == "9" else run[0] for run in runs)
    return fine_shape, "".join(run[0] for run in runs)


def _extract_content_features(content: str) -> list[str]:
    fine_shape, coarse_shape = _word_shape(content)
    n_digits = min(len(extract_digits(content)), 24)
    has_letter = "a" in coarse_shape or "A" in coarse_shape
    symbols = "".join(sorted(set(coarse_shape) - set("aA9")))
    features = [
        "bias",
        f"shape={fine_shape}",
        f"outline={coarse_shape}",
        f"opening={coarse_shape[:2]}",
        f"marks={symbols},{has_letter},{n_digits > 0}",
        f"digits={n_digits},{has_letter}",
        f"length={len(content).bit_length()}",
    ]
    features += (
        f"form={name}"
        for name, pattern in _FORMAT_PATTERNS.items()
        if pattern.fullmatch(content)
    )
    for kind, start, end in find_pattern_spans(content):
        features.append(
            f"valid={kind}" if end - start == len(content) else "holds_more"
        )
    compact = content.replace(" ", "")
    if _IBAN.fullmatch(compact) and iban_remainder(compact) == 1:
        features.append("valid=iban")
    return features
