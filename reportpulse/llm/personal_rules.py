"""Personal data that its form gives away: e-mail and IP addresses, card and phone numbers.

Matches are leftmost and do not overlap within a kind. A match that fails its check (parts
of an IP address, digits of a number, the card's check digit) is dropped, and the search
goes on after it. Every scan takes time in proportion to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); ``kind`` is an index into ``KINDS``."""

    start: int
    kind: int
    end: int


_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a match would belong to it, so a match starts at the first of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def digits_of(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@``: the run of allowed characters before it, and a domain after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            *_, local = [None, *_LOCAL_PART.finditer(text, free, at)]
            if local and local.end() == at:
                yield local.start(), domain.end()
                free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def find_base_spans(text: str) -> list[Span]:
    """All spans that pass their checks, by start and then by kind."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)
