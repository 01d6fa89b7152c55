"""Detect the licenses declared in documents."""

from tickloom.llm.licenses.classifier import NONE, UNKNOWN
from tickloom.llm.licenses.scanning import (
    fit_classifier,
    scan_licenses,
    standard_classifier,
)

__all__ = ["NONE", "UNKNOWN", "fit_classifier", "scan_licenses", "standard_classifier"]
