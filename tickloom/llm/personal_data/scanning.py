"""Single-pass, shuffle-free PII detection and redaction."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from tickloom.llm.personal_data.detector import Detector
from tickloom.llm.personal_data.examples import generate_labelled_sentences
from tickloom.llm.personal_data.spans import TRIGGER_PATTERN, Span
from tickloom.llm.texts import make_text_udf, sanitize_text

_FINDINGS_SCHEMA = "spans array<struct<kind string, start int, end int, probability double>>, redacted string"


@cache
def standard_detector() -> Detector:
    """Return the default detector, trained on synthetic sentences. The first call takes a few seconds."""
    return Detector.fit(generate_labelled_sentences())


def fit_detector(
    labelled_df: DataFrame, max_texts: int = 5000, precision: float = 0.98
) -> Detector:
    """Train a detector on up to ``max_texts`` sampled rows with ``text`` and ``spans`` (kind, start, end) columns."""
    sample_df = (
        labelled_df.select(sanitize_text().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_texts)
    )
    examples = (
        (
            text,
            [
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            ],
        )
        for text, spans in sample_df.collect()
    )
    return Detector.fit(examples, precision)


def find_personal_data(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` sorted by kind and start, and the ``redacted`` text for each input row.

    Offsets are in code points and end offsets are exclusive. ``probability`` is null for spans that match
    a strict format. Redaction replaces each span, or each group of overlapping spans, with a placeholder
    such as ``[EMAIL]``. A null text has no spans and stays null.
    """
    findings_df = docs.select(
        "doc_id",
        "text",
        _findings_column(detector or standard_detector()).alias("found"),
    )
    return findings_df.select(
        "doc_id", "found.spans", coalesce("found.redacted", "text").alias("redacted")
    )


def _findings_column(detector: Detector) -> Column:
    def detect(texts: pa.Array) -> dict:
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(texts, TRIGGER_PATTERN)
        )
        candidate_texts = texts.take(candidate_indices).to_pylist()
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for index, text, detections in zip(
            candidate_indices, candidate_texts, detector.detect(candidate_texts)
        ):
            spans[index] = [
                (*span, probability) for span, probability in detections.items()
            ]
            redacted[index] = _redact(text, list(detections)) if detections else None
        return {"spans": spans, "redacted": redacted}

    return make_text_udf(detect, _FINDINGS_SCHEMA)(sanitize_text())


def _redact(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]
