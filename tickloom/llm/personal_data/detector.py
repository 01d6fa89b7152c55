"""Detect personal data by generating candidate spans, scoring them with boosted trees and applying thresholds."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tickloom.llm.personal_data.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tickloom.llm.personal_data.features import extract_features
from tickloom.llm.personal_data.spans import (
    KINDS,
    TRIGGER_PATTERN,
    Span,
    find_candidate_spans,
    certain_spans,
)

_HOLDOUT_INTERVAL = 3
_MIN_THRESHOLD = 0.5
_SCORING_BATCH_SIZE = 20_000
_TRIGGER_PATTERN = re.compile(TRIGGER_PATTERN)


@dataclass(frozen=True)
class Detector:
    """Boosted trees with Platt scaling coefficients and a per-kind probability threshold for redaction."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        target_precision: float = 0.98,
    ) -> "Detector":
        """Train on about two thirds of the labelled texts and calibrate on the rest.

        Each kind's threshold is the lowest value, at least 0.5, at which held-out spans reach ``target_precision``.
        """
        feature_rows, labels, kinds, holdout_mask = [], [], [], []
        rng = np.random.default_rng(0)
        for text, true_spans in examples:
            is_holdout = rng.integers(_HOLDOUT_INTERVAL) == 0
            for span, features in _featurize_candidates(_find_candidate_lines(text)):
                feature_rows.append(features)
                labels.append(span in true_spans)
                kinds.append(span.kind)
                holdout_mask.append(is_holdout)
        feature_rows, (labels, holdout_mask), kinds = (
            np.array(feature_rows, float),
            np.array([labels, holdout_mask], bool),
            np.array(kinds),
        )
        if len(set(zip(labels, holdout_mask))) < 4:
            raise ValueError(
                "Training needs several examples both of personal data and of look-alikes"
            )
        trees = BoostedTrees.fit(feature_rows[~holdout_mask], labels[~holdout_mask])
        margins, labels, kinds = (
            trees.margins(feature_rows[holdout_mask]),
            labels[holdout_mask],
            kinds[holdout_mask],
        )
        calibration = fit_platt_scaling(margins, labels)
        probabilities = sigmoid(np.polyval(calibration, margins))
        thresholds = {
            kind: _find_threshold(
                probabilities[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def detect(self, texts: Sequence[str]) -> list[dict[Span, float | None]]:
        """Return a mapping from span to probability for each text, ordered by kind and start offset.

        Rule-based matches from ``certain_spans`` have a probability of None. Candidates that meet their threshold
        are added in descending order of probability, unless they are fully covered by rule-based matches or
        overlap a candidate that was already added.
        """
        lines = [list(_find_candidate_lines(text)) for text in texts]
        accepted = [[] for _ in texts]
        candidates = (
            (text_index, *candidate)
            for text_index, text_lines in enumerate(lines)
            for candidate in _featurize_candidates(text_lines)
        )
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            text_indices, spans, feature_rows = zip(*batch)
            probabilities = sigmoid(
                np.polyval(
                    self.calibration, self.trees.margins(np.array(feature_rows, float))
                )
            )
            for text_index, span, probability in zip(
                text_indices, spans, probabilities.tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[text_index].append((probability, span))
        return list(map(_select_spans, texts, lines, accepted))


def _find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if _TRIGGER_PATTERN.search(line):
            yield offset, line
        offset += len(line) + 1


def _featurize_candidates(
    lines: Iterable[tuple[int, str]],
) -> Iterator[tuple[Span, list[float]]]:
    return (
        (_shift_span(span, offset), extract_features(line, span))
        for offset, line in lines
        for span in find_candidate_spans(line)
    )


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, offset + span.start, offset + span.end)


def _select_spans(
    text: str, lines: list[tuple[int, str]], accepted: list[tuple[float, Span]]
) -> dict[Span, float | None]:
    selected = {
        _shift_span(span, offset): None
        for offset, line in lines
        for span in certain_spans(line)
    }
    rule_mask, model_mask = np.zeros((2, len(text)), bool)
    for _, start, end in selected:
        rule_mask[start:end] = True
    for probability, span in sorted(accepted, reverse=True):
        if (
            not rule_mask[span.start : span.end].all()
            and not model_mask[span.start : span.end].any()
        ):
            selected[span], model_mask[span.start : span.end] = probability, True
    return dict(
        sorted(
            selected.items(), key=lambda entry: (KINDS.index(entry[0].kind), entry[0])
        )
    )


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold that reaches ``target_precision``, or 1.0 to disable the kind if none does."""
    for threshold in [
        _MIN_THRESHOLD,
        *np.unique(probabilities[probabilities > _MIN_THRESHOLD]).tolist(),
    ]:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= target_precision:
            return threshold
    return 1.0
