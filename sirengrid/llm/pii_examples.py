"""Synthetic labelled sentences for training the PII model when no training data is available.

All values are randomly generated from the templates below; no real personal data is used.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sirengrid.llm.batches import Columns, map_partitions, rows_to_columns
from sirengrid.llm.pii_patterns import Span, extract_digits, iban_remainder, passes_luhn
from sirengrid.llm.pii_segments import SECRET_CUES, TITLES

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Pipe-delimited templates. Placeholders: # digit, ~ integer from 0 to 255, ^ hex digit,
# * alphanumeric, & uppercase letter or digit, < random word, > capitalized random word.
_FORMATS = {
    "email": "<@<.<|<.<@<.<|<##@<#.<.<|<.##@<.<.<|>_>@<-<.<|<+<@<.<|< [at] < [dot] <|<(at)<.<",
    "ip": "~.~.~.~|~.~.~.~|^^^^:^^^:^^^^:^:^^^^:^^^:^^^^:^^^^|^^^^:^^^::^^^^:^^",
    "card": "################|################|#### #### #### ####|####-####-####-####"
    "|#### ###### #####",
    "phone": "+# (###) ###-####|+## ## #### ####|+###########|+## # ## ## ## ##|+#-###-###-####"
    "|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0## #### ####",
    "national_id": "###-##-####",
    "iban": "DE00 #### #### #### #### ##|GB00 &&&& #### #### #### ##|ES00####################"
    "|FR00 #### #### #### #### #### ###|NL00&&&&##########",
    "secret": "|".join(
        ("^" * 32, "^" * 40, "^" * 64, "*" * 32, "<_" + "*" * 30, "&" * 20)
    )
    + "|<<|>>",
    "name": ">|> >|> >|> > >|> >->|> van >",
    "address": "### > Street|## > Avenue|#### > > Road|# > Lane|### > Drive|## > Boulevard"
    "|### > St|## > Ave|## rue de la >|# rue >|## avenue des >",
    None: "#|##|###|####|19##|20##|######|#.#|#.#.#|##.##|#,###,###|20##-##-##|##/##/20##|##:##"
    "|##:##:##|19##-20##|##-##|978-#-##-######-#|9##.~.7##.~|v#.##|<#|>#|&&-&& #.#|> #.#|> #"
    "|> >, > #.#|> > 20##|## > 20##|## ## ##|#.# #.# ##.#|## >|### > >|20## > >|<-##|##th"
    "|<.</<#/###|##########|#.##############|^^^^^^^|^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
}
# Prefixes that may precede a value. Names, and often secrets, are only identifiable by these cues.
_CUES = {
    "email": "|||email: |write to |<",
    "ip": "|||host |IP: |from ",
    "card": "|||card |card number: ",
    "phone": "|||call |Tel. |phone: |tel:",
    "national_id": "||SSN |SSN: ",
    "iban": "||IBAN |IBAN: |account ",
    "secret": 'token = "|token: |api_key=|secret = \'|password: |Bearer |key = "|TOKEN='
    "|password=",
    "name": "|".join(
        [*(f"{title}{dot} " for title in TITLES for dot in ("", ".")), "my name is "]
    )
    + "|Contact |contact |Dear " * 2,
    "address": "||at |lives at |Address: ",
    None: "||||version |Version |page |in |order |$|No. |ISBN |chapter ",
}
_NON_PII_DIGEST_PREFIXES = (
    "commit ",
    "sha1 ",
    "checksum: ",
    "revision ",
    "md5 ",
    "hash ",
)
_NON_PII_CAPITALIZED_FORMATS = (
    "> >|> >|> > >|> > > > >|&&& > > >|<. > >|<.\n> >|Contact Us|Dear Customer|# ms. >|name. >"
    "|contact. >"
)
_SEPARATORS = (" ", " ", " ", " ", ", ", ". ", "\n", " | ", "! ", "; ", '" ')
_COMMON_WORDS = (
    "the of and to in is for with at on de la le et der die und en el que".split()
)
_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + string.digits,
}


def generate_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences containing PII and non-PII values, with the PII labelled in `spans`."""

    def generate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield rows_to_columns(
                generate_example(random.Random(f"{seed}/{n}"))
                for n in batch["id"].to_pylist()
            )

    return map_partitions(spark.range(n_examples), generate_partition, EXAMPLE_SCHEMA)


def generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    """Generate a sentence with one or two random values, and return it with its PII spans."""
    text = _generate_filler(rng, rng.randint(0, 3))
    spans = []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice([*_FORMATS, *[None] * 5])
        cue = rng.choice(_CUES[kind].split("|"))
        value = _generate_value(rng, kind)
        if kind == "secret" and rng.random() < 0.3:
            kind = None
            cue = rng.choice(_NON_PII_DIGEST_PREFIXES)
        elif kind == "name" and rng.random() < 0.15:
            cue, value = cue.upper(), value.upper()
        elif kind is None and rng.random() < 0.2:
            cue = rng.choice(SECRET_CUES) + rng.choice((" ", " ", " is ", ". ", ", "))
            value = _generate_filler(rng, 1).strip()
        elif kind is None and rng.random() < 0.35:
            cue = ""
            value = _render_format(
                rng, rng.choice(_NON_PII_CAPITALIZED_FORMATS.split("|"))
            )
        text += cue + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += rng.choice(_SEPARATORS)
        if kind == "name" and rng.random() < 0.2:
            break
        if kind == "name" or rng.random() < 0.7:
            text += f"{rng.choice([rng.choice(_COMMON_WORDS), _generate_word(rng)])} "
        text += _generate_filler(rng, rng.randint(0, 2))
    return text, spans


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _generate_filler(rng: random.Random, n_words: int) -> str:
    words = (
        rng.choice([rng.choice(_COMMON_WORDS), _generate_word(rng)])
        for _ in range(n_words)
    )
    return "".join(
        f"{rng.choice([word, word, word.title(), word.upper()])} " for word in words
    )


def _expand_symbol(rng: random.Random, symbol: str) -> str:
    if symbol in "<>":
        return _generate_word(rng) if symbol == "<" else _generate_word(rng).title()
    if symbol == "~":
        return str(rng.randrange(256))
    return rng.choice(_ALPHABETS.get(symbol, symbol))


def _render_format(rng: random.Random, template: str) -> str:
    return "".join(_expand_symbol(rng, symbol) for symbol in template)


def _generate_value(rng: random.Random, kind: str | None) -> str:
    """Generate a random value of the given kind.

    Only half of the card numbers get their check digit corrected, as a mistyped one is still PII.
    """
    value = _render_format(rng, rng.choice(_FORMATS[kind].split("|")))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    return (
        value.upper() if kind in ("email", "secret") and rng.random() < 0.15 else value
    )
