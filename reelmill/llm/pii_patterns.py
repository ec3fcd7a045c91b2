"""Linear-time detection of standard PII formats using regex patterns and validation checks."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimization: it avoids retrying inside a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An entity from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind."""
    return [
        *_find_emails(text),
        *(Span("ip", *match.span()) for match in _IP.finditer(text) if is_ip(match[0])),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0])
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if _is_phone(match[0])
        ),
    ]


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return _NOT_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def is_ip(text: str) -> bool:
    """Return whether ``text`` is an IPv4 address: four dot-separated numbers of at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IP.fullmatch(text)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    # Search from the @ sign to avoid trying every start position in a long word.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15
