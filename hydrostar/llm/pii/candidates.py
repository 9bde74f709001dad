"""High-recall PII candidate span generation and span feature extraction."""

from __future__ import annotations

import ipaddress
import re
from collections import deque
from collections.abc import Iterator

from hydrostar.llm.pii.rules import DIGIT, KINDS, Span, extract_digits, is_card

CONTEXT_CHARS = 32
# Valid digit counts for each numeric PII kind, and the maximum number of digit groups in a value.
DIGIT_COUNTS = {"phone": range(7, 16), "card": range(12, 20), "ssn": range(9, 10)}
MAX_GROUPS = 6

# Context keywords that typically precede each PII kind, and those that precede non-PII numbers.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv4|ipv6|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
IMPERSONAL_CUES = (
    "order|invoice|isbn|version|build|serial|part|ticket|total|price|page|ref|sku"
)

_CUES = {kind: re.compile(rf"(?i)\b(?:{words})\b") for kind, words in CUES.items()}
_IMPERSONAL = re.compile(rf"(?i)\b(?:{IMPERSONAL_CUES})\b")
_EMAIL_HINTS = ("@", "at]", "at)", "at}", "AT]", "AT)", "AT}", " dot ", " DOT ")
_EMAIL = re.compile(
    r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
    r"[\w-]{1,63}+(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]{1,63}+){1,8}"
)
_PATTERNS = (
    ("ip", re.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}")),
    ("iban", re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")),
)
_DIGIT_GROUP = re.compile("[0-9]+")
_GROUP_GAP = re.compile(r"[  ./-]|\) ?|\)-| ?\(| - ")
_WORD = re.compile(r"[^\W_]+")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")
_DIALABLE = re.compile(r"1?[2-9][0-9]{2}[2-9][0-9]{6}|0[0-9]{8,13}")
_COMMON_DOMAIN = re.compile(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})$")


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII format. Spans may overlap."""
    if any(hint in text for hint in _EMAIL_HINTS):
        yield from (Span("email", *match.span()) for match in _EMAIL.finditer(text))
    if DIGIT.search(text):
        for kind, pattern in _PATTERNS:
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
        yield from _find_numeric_spans(text)


def extract_features(text: str, span: Span) -> list[int]:
    """Return the span's format features followed by its context features, as small integers."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    digits = extract_digits(value)
    group_sizes = [len(word) for word in _WORD.findall(value)] or [0]
    return [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, value),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        len(group_sizes),
        *(
            group_sizes[0],
            group_sizes[len(group_sizes) // 2],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *map(value.count, " -./:@[+"),
        value.count("(") + value.count(")"),
        len(set(_WORD.sub("", value))),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        before[-1:].isalnum()
        or before[-2:-1].isdigit()
        or before[-1:] in ("+", "(", "-"),
        after[:1].isalnum() or after[1:2].isdigit(),
        _distance_to_preceding_cue(_CUES[span.kind], before),
        _distance_to_preceding_cue(_IMPERSONAL, before),
    ]


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups whose digit count fits a numeric PII kind."""
    window: deque[re.Match] = deque(maxlen=MAX_GROUPS)
    for group in _DIGIT_GROUP.finditer(text):
        if window and not _GROUP_GAP.fullmatch(text, window[-1].end(), group.start()):
            window.clear()
        window.append(group)
        digit_count = 0
        for first_group in reversed(window):
            digit_count += first_group.end() - first_group.start()
            has_prefix = text[first_group.start() - 1 : first_group.start()] in (
                "+",
                "(",
            )
            for kind, valid_counts in DIGIT_COUNTS.items():
                if digit_count in valid_counts:
                    yield Span(kind, first_group.start(), group.end())
                    if has_prefix and kind == "phone":
                        yield Span(kind, first_group.start() - 1, group.end())


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format validation for its kind."""
    match kind:
        case "email":
            return bool(_COMMON_DOMAIN.search(value))
        case "card":
            return is_card(value)
        case "phone":
            return value.startswith("+") or bool(
                _DIALABLE.fullmatch(extract_digits(value))
            )
        case "ssn":
            return bool(_SSN.fullmatch(extract_digits(value)))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    try:
        return not ipaddress.ip_address(value.replace("[.]", ".")).is_loopback
    except ValueError:
        return False


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _character_class(character: str) -> int:
    """Encode a character as an ordinal, from 0 (clear boundary) to 4 (likely continuation)."""
    if not character.strip():
        return 0
    return (
        4
        if character.isdigit()
        else 3 if character.isalpha() else 1 + (character in "-/_+#")
    )


def _distance_to_preceding_cue(cue: re.Pattern, before: str) -> int:
    return min(
        (len(before) - match.end() for match in cue.finditer(before)),
        default=CONTEXT_CHARS,
    )
