"""Synthetic sentences with labelled PII, for bootstrapping a model without labelled data.

The labels encode a conservative policy: anything formatted like a card or phone number is PII,
even with an invalid check digit, unless its context marks it as a non-personal ID or a quantity.
"""

import json
import random
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"

# Possible substitutions for each placeholder in a format template.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "~": ("alex", "kim.lee", "sam_93", "jo", "office", "r.novak"),
    "*": ("example", "mail-example", "test", "invalid"),
}
_FILLER = (
    "the",
    "and",
    "please",
    "with",
    "today",
    "see",
    "und",
    "die",
    "pour",
    "los",
    "note:",
)
_NON_PII_KEYWORDS = (
    "order",
    "invoice no.",
    "serial number",
    "tracking id:",
    "Rechnung",
    "ticket",
    "SKU",
)
_NON_PII_UNITS = ("USD", "bytes", "views", "people", "km", "euros")


@dataclass(frozen=True)
class _PiiFormats:
    """Templates for one PII kind: ``evident`` ones need no context, ``vague`` ones need a cue."""

    cues: tuple[str, ...]
    evident: tuple[str, ...] = ()
    vague: tuple[str, ...] = ()


_PII_FORMATS = {
    "email": _PiiFormats(
        ("email", "contact:", "write to", "courriel"),
        (
            "~ [at] * [dot] com",
            "~(at)*.org",
            "~ at * dot net",
            "~[at]*[dot]co[dot]uk",
            "~@*.com",
        ),
        ("~ at *.com", "~ @ *.org"),
    ),
    "ip": _PiiFormats(
        ("IP", "client address", "host"),
        (
            "2001:db8:%%%:%%%%:%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%:%%",
        ),
    ),
    "card": _PiiFormats(
        ("card number", "Visa", "Kreditkarte:", "tarjeta"),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
        ("3##############", "4############"),
    ),
    "phone": _PiiFormats(
        ("phone:", "call me on", "Tel.", "mobile", "teléfono"),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "+## ### ####",
        ),
        ("###-####", "##########", "0### #######", "0##/#######", "0## #### ####"),
    ),
    "ssn": _PiiFormats(
        ("SSN", "social security number is", "tax id:"),
        ("###-##-####",),
        ("#########", "### ## ####"),
    ),
    "iban": _PiiFormats(
        ("IBAN", "bank account", "Konto:"),
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "ES## #### #### #### #### ####",
        ),
    ),
    "birthdate": _PiiFormats(
        ("born on", "date of birth:", "DOB", "geboren am"),
        vague=("1#.0#.19##", "0#/2#/19##", "19##-0#-1#", "#/#/200#"),
    ),
}
# Hard negatives that resemble PII: hashes, times, amounts, versions and ranges.
_NON_PII_FORMATS = (
    "%%%a##############f%%%%%%%%%%%%%",
    "%%%%%c################e%%%%%%%%%",
    "%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%",
    "################b%%%%%%%",
    "%%%%%%%d################",
    "1############",
    "###################",
    "########################",
    "1#:##:##",
    "20##-0#-1# 1#:##",
    "0.################",
    "#####.####",
    "#.###.###",
    "# ### ###",
    "1#.#.####.###",
    "19##-20##",
    "978-#-###-#####-#",
    "## ## ## ## ## ## ## ##",
    "+#.##",
    "+# ###",
)


def generate_example_sentences(
    spark: SparkSession, n_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled rows for :func:`patronscope.llm.personal_data.fit_personal_data_model`."""
    rng = random.Random(seed)
    sentences = json.dumps([_generate_sentence(rng) for _ in range(n_sentences)])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(sentences), _SCHEMA))
    )


def _generate_sentence(rng: random.Random) -> dict:
    kind = rng.choice([*_PII_FORMATS, "card", "phone"])
    formats = _PII_FORMATS[kind]
    template = rng.choice(formats.evident + formats.vague)
    scenario = rng.choice(
        ["announced", "announced", "plain", "plain", "thing", "lookalike"]
    )
    cue = unit = ""
    is_pii = template in formats.evident
    if scenario == "announced":
        cue, is_pii = rng.choice(formats.cues), True
    elif scenario == "lookalike":
        template, is_pii = rng.choice(_NON_PII_FORMATS), False
    elif scenario == "thing" and kind not in ("email", "ip", "iban"):
        marker = rng.choice(_NON_PII_KEYWORDS + _NON_PII_UNITS)
        cue, unit = (marker, "") if marker in _NON_PII_KEYWORDS else ("", marker)
        is_pii = False

    value = "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)
    prefix_words = [*rng.choices(_FILLER, k=rng.randrange(5)), cue]
    prefix = "".join(f"{word} " for word in prefix_words if word)
    suffix = f" {unit}" if unit else rng.choice(["", ".", ",", "\n"])
    suffix += "".join(f" {word}" for word in rng.choices(_FILLER, k=rng.randrange(4)))
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if is_pii else []}
