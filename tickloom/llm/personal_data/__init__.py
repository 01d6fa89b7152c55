"""Detection and redaction of personal data (PII)."""

from tickloom.llm.personal_data.scanning import (
    find_personal_data,
    fit_detector,
    standard_detector,
)
from tickloom.llm.personal_data.spans import CERTAIN_KINDS, KINDS

__all__ = [
    "CERTAIN_KINDS",
    "KINDS",
    "find_personal_data",
    "fit_detector",
    "standard_detector",
]
