"""Rule-based PII detection using regex patterns and digit validation."""

from collections.abc import Callable, Iterator

import regex

# The lookbehinds do not affect matches; they avoid rescanning a long run from every character.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

RULE_KINDS = tuple(_PATTERNS)

# Text that does not match this prefilter cannot match any of the patterns above.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdecimal()]


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".") if octet]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda found: 9 <= len(_extract_digits(found)) <= 15,
}


def is_plausible(kind: str, found: str) -> bool:
    """Return whether `found` passes validation for `kind`. Kinds with no validator always pass."""
    return kind not in _VALIDATORS or _VALIDATORS[kind](found)


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that are valid."""
    for kind, pattern in _PATTERNS.items():
        for match in regex.finditer(pattern, text):
            if is_plausible(kind, match[0]):
                yield kind, match.start(), match.end()
