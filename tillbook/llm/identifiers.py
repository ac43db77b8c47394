"""PII types with their detection patterns, validators and alternative formats."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# Matches are attempted only at the start of a character run, keeping the search linear on long runs.
_PATTERNS = {
    "email": regex.compile(
        rb"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(rb"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_DIGITS = bytes(set(range(256)) - set(string.digits.encode()))
_LENIENT_EMAIL_PATTERN = regex.compile(
    rb"\S+(?: ?@ ?| at | ?[\[(]at[\])] ?)\S+(?:\.| dot | ?\[dot\] ?)\S+"
)
_IPV6_PATTERN = regex.compile(rb"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}", regex.IGNORECASE)

# Templates for synthetic training examples; those under None are hard negatives that resemble PII.
# Placeholders: W is a word, T a top-level domain, # a digit, B an octet and X a group of hex digits.
_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.##@W#.W.T",
        "W_W@W.T",
        "W.W @ W.T",
        "W## at W dot T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W[at]W.T",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B", "X:X:X:X:X:X:X:X"),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0### ### ####",
    ),
    None: (
        "20##-##-##",
        "#.#.##",
        "##:##:##",
        "#,###.##",
        'W = "XXXXXXXX"',
        "W #.#.",
        "####",
        "at W",
    ),
}
_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")


class Span(NamedTuple):
    """The character range ``[start, end)``. Spans sort by start, then by kind in ``KINDS`` order."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: bytes) -> Iterator[Span]:
    """Yield each PII type's valid leftmost matches. ``text`` must have one byte per character."""
    has_digits = bool(text.translate(None, _NOT_DIGITS))
    for kind_index, kind in enumerate(KINDS):
        if b"@" in text if kind == "email" else has_digits:
            for match in _PATTERNS[kind].finditer(text):
                if kind == "email" or is_valid(kind, match[0]):
                    yield Span(match.start(), kind_index, match.end())


def is_valid(kind: str, value: bytes) -> bool:
    """Return whether a value, in any format, is plausible for the given PII type."""
    digits = value.translate(None, _NOT_DIGITS)
    if kind == "email":
        return len(value) <= 320 and bool(_LENIENT_EMAIL_PATTERN.fullmatch(value))
    if kind == "ip":
        octets = [
            octet.lstrip(b"0") or b"0" for octet in regex.findall(rb"[0-9]+", value)
        ]
        has_valid_octets = len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
        return (
            has_valid_octets
            and value.count(b".") == 3
            or bool(_IPV6_PATTERN.fullmatch(value))
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def generate_synthetic_value(
    rng: Random, words: Sequence[str]
) -> tuple[str | None, str]:
    """Return a random PII type (None for a hard negative) and a value in one of its formats."""
    kind = rng.choice(list(_TEMPLATES))
    generators = {
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_DOMAINS),
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "X": lambda: f"{rng.randrange(1 << 16):x}",
    }
    template = rng.choice(_TEMPLATES[kind])
    return kind, "".join(
        generators[char]() if char in generators else char for char in template
    )


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
