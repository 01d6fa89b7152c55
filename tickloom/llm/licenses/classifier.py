"""Sparse multinomial logistic regression over a paragraph's unigrams and bigrams."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickloom.llm import ragged

NONE = "none"
"""Label for paragraphs that declare no license."""
UNKNOWN = "unknown"
"""Label for paragraphs that declare a license outside the known families."""

# Matches everything except lowercase Latin letters and digits. Behaves the same in Java and Python.
SEPARATOR_PATTERN = "[^0-9a-zß-öø-ɏ]+"
# Words too common to be informative. N-grams made up only of these and numbers are not used as features.
_STOP_WORDS = frozenset(
    "a all an and any are as at be by c can for from he her his if in is it its me no not of on one or she that the "
    "there this to was were with you de del dem der des die el en et la las le les los und".split()
)
_MIN_PARAGRAPHS = 3
_HOLDOUT_INTERVAL = 4
_TRAINING_STEPS = 150


def is_telling(word: str) -> bool:
    """Return whether a word is informative, i.e. neither a stop word nor a number."""
    return word not in _STOP_WORDS and not word.isdigit()


def grams(paragraph: str) -> set[str]:
    """Return the unigrams and bigrams that contain at least one informative word."""
    words = re.sub(
        SEPARATOR_PATTERN, " ", paragraph.lower().replace("licence", "license")
    ).split()
    return {
        ngram
        for ngram in (*words, *map(" ".join, pairwise(words)))
        if any(map(is_telling, ngram.split()))
    }


@dataclass(frozen=True)
class Classifier:
    """Linear classifier. A paragraph's calibrated logits are ``bias`` plus the ``weights`` of each of its n-grams."""

    classes: tuple[str, ...]
    bias: list[float]
    weights: dict[str, list[float]]
    least_confidence: float
    """Probability threshold below which a predicted family is reported as unknown."""

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, str]],
        l1_penalty: float = 1e-4,
        precision: float = 0.99,
    ) -> "Classifier":
        """Train with an L1 penalty on three quarters of the labelled paragraphs, and calibrate on the rest.

        Calibration applies temperature scaling, then finds the lowest confidence threshold that achieves ``precision``.
        """
        examples = [(grams(paragraph), label) for paragraph, label in examples]
        classes = tuple(sorted({label for _, label in examples}))
        if (
            NONE not in classes
            or len(classes) < 2
            or len(examples) < 2 * _HOLDOUT_INTERVAL
        ):
            raise ValueError(
                f"Training needs several paragraphs, some labelled {NONE!r} and some with a family"
            )
        doc_freq = Counter(ngram for ngrams, _ in examples for ngram in ngrams)
        vocabulary = sorted(
            ngram for ngram, count in doc_freq.items() if count >= _MIN_PARAGRAPHS
        )
        feature_ids = {
            ngram: feature_id for feature_id, ngram in enumerate(vocabulary, start=1)
        }
        rows = [
            [0, *sorted(feature_ids[ngram] for ngram in ngrams if ngram in feature_ids)]
            for ngrams, _ in examples
        ]
        labels = np.array([classes.index(label) for _, label in examples])
        holdout_idx, train_idx = np.split(
            np.random.default_rng(0).permutation(len(rows)),
            [len(rows) // _HOLDOUT_INTERVAL],
        )

        shape = len(vocabulary) + 1, len(classes)
        weights = _fit_weights(
            _SparseDesignMatrix([rows[i] for i in train_idx]),
            labels[train_idx],
            shape,
            l1_penalty,
        )
        logits = _SparseDesignMatrix([rows[i] for i in holdout_idx]).times(weights)
        temperature = _fit_temperature(logits, labels[holdout_idx])
        min_confidence = _find_confidence_threshold(
            _softmax(logits / temperature), labels[holdout_idx], precision
        )
        bias, *ngram_weights = (weights.astype(float) / temperature).round(3).tolist()
        return cls(
            classes,
            bias,
            {
                ngram: coefs
                for ngram, coefs in zip(vocabulary, ngram_weights)
                if any(coefs)
            },
            min_confidence,
        )


class _SparseDesignMatrix:
    """A sparse binary matrix built from each row's nonzero column indices. Rows must not be empty."""

    def __init__(self, rows: Sequence[list[int]]):
        self._columns = np.concatenate(rows)
        self._bounds = ragged.bounds_from_lengths(np.array(list(map(len, rows))))
        column_order = np.argsort(self._columns)
        self._rows = ragged.segment_ids(self._bounds)[column_order]
        self.used, self._column_starts = np.unique(
            self._columns[column_order], return_index=True
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.T.take(self._columns, axis=1), self._bounds[:-1], axis=1
        ).T

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``errors``, returning one row per column in ``used``."""
        return np.add.reduceat(
            errors.T.take(self._rows, axis=1), self._column_starts, axis=1
        ).T


def _fit_weights(
    design: _SparseDesignMatrix,
    labels: np.ndarray,
    shape: tuple[int, int],
    l1_penalty: float,
) -> np.ndarray:
    """Minimize the mean log loss with proximal AdaGrad. The bias (the first row of weights) is not regularized."""
    weights = np.zeros(shape, np.float32)
    grad_sq_sum = 1e-6
    one_hot_labels = np.eye(shape[1], dtype=np.float32)[labels]
    penalty = l1_penalty * (design.used > 0)[:, None]
    for _ in range(_TRAINING_STEPS):
        gradient = design.transposed_times(
            _softmax(design.times(weights)) - one_hot_labels
        ) / len(labels)
        grad_sq_sum = grad_sq_sum + gradient**2
        updated = weights[design.used] - gradient / np.sqrt(grad_sq_sum)
        weights[design.used] = np.sign(updated) * np.maximum(
            np.abs(updated) - penalty / np.sqrt(grad_sq_sum), 0
        )
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    return float(min(np.geomspace(0.5, 4, 31), key=log_loss))


def _find_confidence_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    confidence = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    cutoffs = np.arange(50, 100) / 100
    valid_cutoffs = (
        cutoff
        for cutoff in cutoffs
        if is_correct[confidence >= cutoff].sum()
        >= precision * (confidence >= cutoff).sum()
    )
    return float(next(valid_cutoffs, cutoffs[-1]))
