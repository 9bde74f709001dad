"""Synthetic training data for users who have no annotated texts of their own.

Each example is a generated sentence containing random values: PII in common formats, or hard
negatives such as dates, amounts, order numbers and card numbers with an invalid check digit.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hydrostar.llm.pii.candidates import CUES, IMPERSONAL_CUES, iban_remainder
from hydrostar.llm.pii.rules import KINDS, SPAN_TYPE, is_card

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hex digit, B a byte and W a word.
FORMATS = {
    "email": (
        *("W@W.com", "W.W##@W.W.org", "Wé@W.fr", "W@Wü.de", "W @ W.net", "W(at)W.de"),
        *(
            "W [at] W [dot] com",
            "W[at]W[dot]org",
            "W.W (at) W (dot) es",
            "W at W dot com",
        ),
    ),
    "ip": (
        *("B.B.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B", "2001:db8::XXXX:XXX"),
        *("fe80::XXX:XXXX:XXXX:XXXX", "2XXX:XXXX:XXXX:XXX:XXXX:XX:XXXX:XXXX"),
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "6###############",
            "37#############",
        ),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "37## ###### #####",
        ),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "(N##)N##-####",
        ),
        *("+1 (N##) N##-####", "+44 N# #### ####", "+49 N##/#######", "+N##########"),
        *("0N# #### ####", "0N ## ## ## ##", "0N##/#######", "0049 N# ########"),
    ),
    "ssn": ("1##-N#-N###", "4##-#N-##N#", "5##-N#-###N", "0N#-N#-#N##", "2##-N#-N###"),
    "iban": (
        "DE####################",
        "DE## #### #### #### #### ##",
        "GB##BANK##############",
    ),
}
# Ambiguous formats that count as PII only when preceded by a context keyword.
BARE_FORMATS = {
    "phone": ("N##N######", "N##-####", "N## ### ###"),
    "ssn": ("1##N#N###",),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "20##-0N-1#",
        "1#.0N.20##",
        "0N/1#/20##",
        "20##-0N-1# 1#:3#:4#",
        "19##-20##",
        "1#:3#:4#",
    ),
    *(
        "N ### ### ###",
        "N#.###.###",
        "N###.####",
        "N#.######",
        "0.#########",
        "#####-####",
    ),
    *(
        "978-#-####-####-#",
        "N.#.####.###",
        "N###.###.###.###",
        "N##.N##.9##.N##",
        "N.#.#.#.#",
    ),
    *("## ## ## ## ## ## ## ##", "### ### ### ### ### ###", "19## 20## 19## 20## 20##"),
    *(
        "XX:XX:XX:XX:XX:XX",
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
        '"' + "X" * 40 + '"',
    ),
    *(
        "XX#########XXX",
        "a############b",
        "W#######",
        "W at W.W",
        "W at W.com",
        "W@#.#.#",
    ),
    *("#" * length for length in range(7, 21)),
)
_LEADING_SEPARATORS = (" ", " ", " ", ": ", ". ", ", ", "\n", " is ", " = ")
_TRAILING_SEPARATORS = (" ", " ", " ", ". ", ", ", "\n", "; ", "!! ", " | ")


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate deterministic examples of ``text`` annotated with ``spans`` (kind, start, end)."""
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(Random(seed)) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return spark.range(count).mapInArrow(generate_batches, from_arrow_schema(schema))


def _generate_example(rng: Random) -> dict:
    text, spans = _random_words(rng), []
    for mention_index in range(rng.choice((1, 1, 1, 1, 2))):
        cue, value, kind = _generate_mention(rng)
        text += f" {cue}" if cue else ""
        text += (
            (" " if mention_index else rng.choice(_LEADING_SEPARATORS)) if text else ""
        )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value
    suffix = _random_words(rng)
    return {
        "text": text + (suffix and rng.choice(_TRAILING_SEPARATORS) + suffix),
        "spans": spans,
    }


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Return ``(cue, value, kind)``. The cue may be empty, and the kind is None for non-PII."""
    kind = rng.choice((*KINDS, "phone"))
    draw = rng.random()
    cue = rng.choice(CUES[kind].replace("?", "").split("|"))
    non_pii_cue = rng.choice(("", rng.choice(IMPERSONAL_CUES.split("|"))))
    if draw < 0.4:
        return (
            non_pii_cue,
            _fill_template(rng, rng.choice(HARD_NEGATIVE_FORMATS), "card", valid=False),
            None,
        )
    if draw < 0.6 and kind in BARE_FORMATS:
        value = _fill_template(rng, rng.choice(BARE_FORMATS[kind]))
        return rng.choice(((cue, value, kind), (non_pii_cue, value, None)))
    if draw < 0.6 and kind in ("card", "iban"):
        return (
            non_pii_cue,
            _fill_template(rng, rng.choice(FORMATS[kind]), kind, valid=False),
            None,
        )
    return (
        rng.choice(("", cue)),
        _fill_template(rng, rng.choice(FORMATS[kind]), kind),
        kind,
    )


def _fill_template(
    rng: Random, template: str, kind: str = "", valid: bool = True
) -> str:
    """Fill a template randomly. If ``kind`` has a checksum, ``valid`` sets whether it passes."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "B": lambda: str(rng.randrange(256)),
        "W": lambda: _random_word(rng),
    }
    validators = {
        "card": is_card,
        "iban": lambda value: iban_remainder(value.replace(" ", "")) == 1,
    }
    while True:
        value = re.sub(
            "#" if kind == "iban" else "[#NXBW]",
            lambda match: generators[match[0]](),
            template,
        )
        if kind not in validators or validators[kind](value) == valid:
            return value


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_words(rng: Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randrange(7)))
