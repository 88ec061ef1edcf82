"""PII detection using regular expressions and validators. All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
# Each pattern starts with a literal or simple character class so the regex engine can skip ahead.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A PII entity's kind and code point offsets, from `start` to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an alphanumeric IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then scanning backwards for the local part.

    This avoids retrying the match at every character of a long word that has no @.
    """
    previous_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in _MAILBOX_CHARS:
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end)


_VALIDATED_PATTERNS = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
}
PATTERN_KINDS = ("email", *_VALIDATED_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each PII kind and return the valid ones."""
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in _VALIDATED_PATTERNS.items():
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans
