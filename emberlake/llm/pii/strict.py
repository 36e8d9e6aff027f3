"""PII spans and rule-based detection of the four strict formats, which need no model."""

from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        """Return the sort key: start, then kind in PII_KINDS order, then end."""
        return self.start, PII_KINDS.index(self.kind), self.end


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return "".join(character for character in value if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    """Return whether the digits form an IPv4 octet (0-255), ignoring leading zeros."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# The lookbehinds don't affect the matches. They avoid retrying at every character of a long run.
_FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: all(map(is_octet, value.split("."))),
    ),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
STRICT_KINDS = tuple(_FORMATS)


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
