"""Strict detection rules whose matches are always treated as PII. All run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

DIGIT = re.compile("[0-9]")
_LOCAL_PART = f"{string.ascii_letters}{string.digits}._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII kind and its half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return the ASCII digits in the text."""
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are not retried."""
    spans = list(_find_email_spans(text))
    if DIGIT.search(text):
        numeric_rules = (
            ("ip", _IP, is_ipv4),
            ("card", _CARD, is_card),
            ("phone", _PHONE, is_phone),
        )
        for kind, pattern, is_valid in numeric_rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans. Match the domain first, then extend left, to skip ordinary words cheaply."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1
