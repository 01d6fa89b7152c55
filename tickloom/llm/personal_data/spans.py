"""Regex matching of certain (strict-format) and candidate PII spans. Spans never cross a newline."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "birth_date", "secret")

# Prefilter that matches every line with a certain or candidate span. Behaves the same in RE2 and Python.
TRIGGER_PATTERN = r"[0-9@=:]|[\[({ ](?i:dot)[\])} ]|[\[({](?i:at)[\])}]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_DOMAIN_LABEL = r"[\w-]{1,63}+"
_HOST = rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})"
_CANDIDATE_PATTERNS = (
    ("email", re.compile(rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}{_HOST}{{1,4}})")),
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}+ at {_DOMAIN_LABEL}{_OBFUSCATED_DOT}{_HOST}{{0,3}})"
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\]| dot )[0-9]{1,3}){3})(?![0-9])"
        ),
    ),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2})"),
    ),
    ("secret", re.compile(r"""\w ?[=:] ?["']?([^\s"',;=:]{6,200})(?<!\.)""")),
)
_NUMBER_SEQUENCE = re.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_MAX_DIGIT_GROUPS = 7
_DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": (9,),
    "birth_date": range(6, 9),
}


class Span(NamedTuple):
    """A PII kind and its half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def certain_spans(line: str) -> Iterator[Span]:
    """Yield spans that match a strict format and pass validation. Spans of different kinds may overlap."""
    last_end = 0
    for domain in _DOMAIN.finditer(line):
        # Scan the local part backwards from the "@" to keep this linear; a forward search would not be.
        search_start = max(last_end, line.rfind("@", last_end, domain.start()))
        start = search_start + len(
            line[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, last_end := domain.end())
    for match in _IP.finditer(line):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(line):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(line):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(line: str) -> list[Span]:
    """Return spans that loosely match a PII format. They may overlap, and most are false positives."""
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    for sequence in _NUMBER_SEQUENCE.finditer(line):
        groups = list(_DIGIT_GROUP.finditer(line, *sequence.span()))
        for index, first_group in enumerate(groups):
            digit_count = 0
            for last_group in groups[index : index + _MAX_DIGIT_GROUPS]:
                digit_count += len(last_group[1])
                kinds = (
                    kind
                    for kind, lengths in _DIGIT_COUNTS_BY_KIND.items()
                    if digit_count in lengths
                )
                spans.update(
                    Span(kind, first_group.start(), last_group.end()) for kind in kinds
                )
    return sorted(spans)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    values = list(map(int, reversed(digits)))
    return (
        sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an alphanumeric IBAN, which is 1 if the checksum is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255
