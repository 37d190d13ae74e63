"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of zero-based code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# The first two patterns have optional suffixes so that a partial match is consumed and rejected
# once. Otherwise the regex engine would retry from every character, taking quadratic time.
_PATTERNS_BY_KIND = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        _is_email,
    ),
    "ip": (r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_patterns(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS_BY_KIND.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
