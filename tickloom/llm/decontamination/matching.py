"""Match test items in texts: retrieve candidates with BM25, then verify question and answer overlap."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import ragged
from tickloom.llm.decontamination.bm25 import BM25Index
from tickloom.llm.texts import Texts, Words

MATCH_SCHEMA = "struct<item_id bigint, score double, question_overlap double, answer_overlap double, longest_run int>"

_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_UNICODE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PHRASE_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


@dataclass(frozen=True)
class Criteria:
    """Thresholds for deciding whether a text contains a test item. Matching ignores case and punctuation.

    A text always matches if it quotes ``run_words`` consecutive words of an item, or all of a shorter item.
    A retrieved text also matches if its n-grams cover enough of the item, which catches edited copies.
    """

    run_words: int = 13
    passage_words: int = 32
    """Length of the overlapping passages used as queries."""
    phrase_words: int = 4
    """N-gram size used to measure overlap. Shorter items are skipped because they are too common."""
    joint_overlap: float = 0.5
    """Minimum overlap fraction that both the question and the answer must reach."""
    question_overlap: float = 0.8
    """Minimum overlap fraction for a match on the question alone."""

    def __post_init__(self):
        if not 1 <= self.phrase_words <= self.run_words <= self.passage_words:
            raise ValueError("A phrase must fit in a run, and a run in a passage")


class BenchmarkMatcher:
    """An index of test items, given as ``(id, question, answer)`` tuples."""

    def __init__(
        self, items: Sequence[tuple[int | None, str, str]], criteria: Criteria
    ):
        self._criteria = criteria
        lengths = np.diff(_tokenize_items(items).bounds[::2])
        items = [
            item
            for item, length in zip(items, lengths)
            if length >= criteria.phrase_words
        ]
        self._vocabulary, terms, part_bounds = _tokenize_items(items)
        self._ids = [item_id for item_id, _, _ in items]
        self._bounds = part_bounds[::2]
        self._question_words = np.diff(part_bounds)[::2]
        self._phrases = self._phrase_hashes(terms)
        self._index = BM25Index(
            terms.astype(np.int64), self._bounds, criteria.run_words
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, one ``MATCH_SCHEMA`` tuple per item it contains."""
        vocabulary, codes, bounds = _tokenize_normalized(texts)
        terms = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy()[codes]
        )
        text_idx, item_idx, score = self._retrieve(terms, bounds)
        ngram_counts = np.diff(self._bounds)[item_idx] - self._criteria.phrase_words + 1
        lookup_keys = self._phrases[
            ragged.concat_ranges(self._bounds[item_idx], ngram_counts)
        ] + np.repeat(text_idx, ngram_counts)
        is_shared = pc.is_in(
            lookup_keys, pa.array(self._phrases_by_text(terms, bounds))
        ).to_numpy(zero_copy_only=False)
        results = [[] for _ in range(len(texts))]
        pair_bounds = ragged.bounds_from_lengths(ngram_counts)
        for pair in np.flatnonzero(ragged.count(is_shared, pair_bounds)):
            if metrics := self._verify(
                item_idx[pair], is_shared[pair_bounds[pair] : pair_bounds[pair + 1]]
            ):
                results[text_idx[pair]].append(
                    (self._ids[item_idx[pair]], round(score[pair], 6), *metrics)
                )
        return results

    def _retrieve(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query every passage and return the candidate (text, item) pairs with their best passage scores."""
        width = self._criteria.passage_words
        lengths = np.diff(bounds)
        stride = width - self._criteria.run_words + 1
        passage_counts = np.maximum(-(-(lengths - width) // stride), 0) + 1
        text_idx = np.repeat(np.arange(len(lengths)), passage_counts)
        starts = bounds[text_idx] + ragged.concat_ranges(0, passage_counts) * stride
        in_vocab_idx = np.flatnonzero(terms >= 0)
        first, end = np.searchsorted(
            in_vocab_idx, [starts, np.minimum(starts + width, bounds[text_idx + 1])]
        )
        passage_terms = terms[in_vocab_idx[ragged.concat_ranges(first, end - first)]]
        passage_idx, item_idx, score = self._index.search(
            np.repeat(np.arange(len(text_idx)), end - first), passage_terms
        )
        best = np.lexsort((-score, item_idx, text_idx[passage_idx]))
        best = best[ragged.run_bounds(text_idx[passage_idx[best]], item_idx[best])[:-1]]
        return text_idx[passage_idx[best]], item_idx[best], score[best]

    def _verify(
        self, item_idx: int, is_shared: np.ndarray
    ) -> tuple[float | None, float | None, int] | None:
        """Return both overlaps and the longest run, or None if the item's shared n-grams do not meet the criteria."""
        criteria = self._criteria
        is_covered = np.convolve(is_shared, np.ones(criteria.phrase_words, bool))
        question_length = self._question_words[item_idx]
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None
            for part in np.split(is_covered, [question_length])
        )
        run_bounds = ragged.run_bounds(is_shared)
        longest_run = (
            np.diff(run_bounds)[is_shared[run_bounds[:-1]]].max()
            + criteria.phrase_words
            - 1
        )
        is_quoted = longest_run >= min(criteria.run_words, len(is_covered))
        is_joint_match = all(
            overlap >= criteria.joint_overlap
            for overlap in (question_overlap, answer_overlap)
            if overlap is not None
        )
        is_question_match = (
            question_length >= 2 * criteria.phrase_words
            and question_overlap >= criteria.question_overlap
        )
        return (
            (question_overlap, answer_overlap, longest_run)
            if is_quoted or is_joint_match or is_question_match
            else None
        )

    def _phrases_by_text(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the hash of every n-gram of in-vocabulary words, offset by the index of its text."""
        last_offset = self._criteria.phrase_words - 1
        in_vocab_idx = np.flatnonzero(terms >= 0)
        last_positions = in_vocab_idx[last_offset:]
        starts = in_vocab_idx[: len(last_positions)][
            last_positions - in_vocab_idx[: len(last_positions)] == last_offset
        ]
        text_idx = np.searchsorted(bounds, starts, side="right") - 1
        return (self._phrase_hashes(terms)[starts] + text_idx)[
            starts + last_offset < bounds[text_idx + 1]
        ]

    def _phrase_hashes(self, terms: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(terms), np.int64)
        for offset in range(self._criteria.phrase_words):
            hashes = (hashes + np.roll(terms, -offset)) * _PHRASE_HASH_MULTIPLIER
        return hashes


def _tokenize_items(items: Sequence[tuple[int | None, str, str]]) -> Words:
    return _tokenize_normalized(
        pa.array([part for _, *parts in items for part in parts], pa.large_string())
    )


def _tokenize_normalized(texts: pa.Array) -> Words:
    lowercased = Texts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATORS, " ")
    )
    vocabulary, codes, bounds = lowercased.split(lowercased.among(_ASCII_SEPARATORS))
    casefolded = pc.replace_substring(vocabulary, "ß", "ss").dictionary_encode()
    return Words(casefolded.dictionary, casefolded.indices.to_numpy()[codes], bounds)
