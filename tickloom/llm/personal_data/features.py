"""Format and context features used by the tree model to classify candidate PII spans."""

import ipaddress
import math
import re
from collections import Counter

from tickloom.llm.personal_data.spans import KINDS, Span, iban_remainder, passes_luhn

_CONTEXT_CHARS = 40
# Keyword prefixes that indicate each PII kind. The None entry holds keywords for non-PII identifiers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|host|server|address|client|login|connect",
    "card": "card|visa|mastercard|amex|credit|debit|charge|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobil|móvil|cell|fax|dial|ring|text me|whatsapp",
    "national_id": "ssn|social security|tax id|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|dob|geboren|geburt|née? le|naci",
    "secret": "passw|pwd|secret|token|key|apikey|bearer|credential|auth",
    None: "order|invoice|isbn|serial|version|commit|sha|md5|checksum|digest|part|ticket|ref|tracking|total|price|"
    "model|build|published|released|updated|due|file|page|timestamp|population|uuid|mac",
}
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{keywords})")
    for kind, keywords in _CONTEXT_KEYWORDS.items()
}
_UNIT_PATTERN = re.compile(
    r" ?(?:[%€$]|(?:units|items|people|bytes|km|kg|ms|usd|eur|dollars|euros)\b)"
)
# API key prefixes of widely used services.
_API_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "sk-", "xoxb-")


def extract_features(line: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span in ``line``."""
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_extract_format_features(line[span.start : span.end], span.kind),
        *_context_features(before, after, span.kind),
    ]


def _extract_format_features(value: str, kind: str) -> list[float]:
    groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(groups)
    return [
        len(value),
        len(digits),
        len(groups),
        *(
            len(group)
            for group in (
                groups[0],
                groups[len(groups) // 2],
                groups[-1],
                max(groups, key=len),
            )
        ),
        int(digits[:1] or -1),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        *map(value.count, " -./:_"),
        sum(separator in value for separator in " -./"),
        value[0] in "+(",
        value.count("(") != value.count(")"),
        -sum(count * math.log2(count / len(value)) for count in Counter(value).values())
        / len(value),
        _is_valid(value, digits, kind),
    ]


def _is_valid(value: str, digits: str, kind: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "email":
        return re.search(r"\W[a-z]{2,4}$", value.lower()) is not None
    if kind == "ip":
        try:
            ipaddress.ip_address(re.sub(r"\[\.\]| dot ", ".", value))
        except ValueError:
            return False
        return True
    return value.startswith(_API_KEY_PREFIXES)


def _context_features(before: str, after: str, kind: str) -> list[float]:
    before, after = before.lower(), after.lower()
    pii_distance, non_pii_distance = (
        _distance_to_last_cue(_KEYWORD_PATTERNS[key], before) for key in (kind, None)
    )
    return [
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        _KEYWORD_PATTERNS[kind].search(after) is not None,
        _UNIT_PATTERN.match(after) is not None,
        before.rstrip(" \"'").endswith(("=", ":")),
        before[-1:].isalnum() or after[:1].isalnum(),
        re.search(r"[0-9][ ()./-]{0,2}$", before[-3:]) is not None,
        re.match(r"[ ()./-]{1,2}[0-9]", after) is not None,
    ]


def _distance_to_last_cue(pattern: re.Pattern, text: str) -> int:
    return min(
        (len(text) - match.end() for match in pattern.finditer(text)),
        default=_CONTEXT_CHARS,
    )
