"""A BM25 inverted index of test items, searched with block-max WAND (Ding and Suel, 2011).

Each item has its own threshold: the minimum score of a passage that quotes ``run_words`` consecutive
words of the item. Scores are normalized by this threshold, so the search returns everything that scores
at least 1 and never misses such a quotation.
"""

import numpy as np

from tickloom.llm import ragged

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_POSTINGS_PER_BLOCK = 8
# Slightly below 1, so that floating-point error never drops a passage that is exactly on the threshold.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6
_POSTING_BITS = 32


class BM25Index:
    """Inverted index built from a ragged array of each item's term ids. Postings are numbered by item, then term.

    Every item must have at least one term, and term ids must be contiguous from zero.
    """

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, run_words: int):
        self.n_items = len(bounds) - 1
        n_terms = terms.max(initial=0) + 1
        lengths = np.diff(bounds)
        pairs = ragged.segment_ids(bounds) * n_terms + terms
        pairs, word_postings, term_freq = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        self.item, self.term = np.divmod(pairs, n_terms)
        doc_freq = np.bincount(self.term)
        idf = np.log1p((self.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[self.item] * self.n_items / max(len(terms), 1)
        score = (
            idf[self.term]
            * term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * relative_length))
        )
        self.impact = (
            score
            / _compute_min_run_scores(score, word_postings, bounds, run_words)[
                self.item
            ]
        )

        self._by_term = np.argsort(self.term, kind="stable")
        self._term_then_item = (self.term * self.n_items + self.item)[self._by_term]
        list_bounds = ragged.bounds_from_lengths(doc_freq)
        block_bounds = ragged.run_bounds(
            self.term[self._by_term],
            ragged.concat_ranges(0, doc_freq) // _POSTINGS_PER_BLOCK,
        )
        self._list_start = self._by_term[list_bounds[:-1]]
        self._list_max, self._list_end = self._maximum(
            self.impact, list_bounds
        ), self._maximum(self.item, list_bounds)
        self._block_max, self._block_end = self._maximum(
            self.impact, block_bounds
        ), self._maximum(self.item, block_bounds)

    def search(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage, item and score of every hit, given parallel arrays of passage ids and term ids.

        Each passage has a cursor into the posting list of each of its terms. All passages advance in lockstep,
        one pivot per iteration, so the work is vectorized in NumPy.
        """
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        cursors = np.sort(passages << _POSTING_BITS | self._list_start[terms])
        cursors = cursors[ragged.run_bounds(cursors)[:-1]]
        while len(cursors):
            cursors, new_hits = self._advance(
                cursors >> _POSTING_BITS, cursors & (1 << _POSTING_BITS) - 1
            )
            hits.append(new_hits)
        passage, item, score = map(np.concatenate, zip(*hits))
        return passage, item, score

    def _advance(
        self, passage: np.ndarray, posting: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Evaluate each passage's pivot: the first item where the lists' summed maximum impacts reach the threshold."""
        bounds = ragged.run_bounds(passage)
        cumulative_impact = np.concatenate([[0], np.cumsum(self._list_max[posting])])
        pivot = (
            np.searchsorted(
                cumulative_impact,
                cumulative_impact[bounds[:-1]] + _THRESHOLD_TOLERANCE_FACTOR,
            )
            - 1
        )
        has_pivot = pivot < bounds[1:]
        passage_ids = passage[pivot[has_pivot]]
        pivot_item = self.item[posting[pivot[has_pivot]]]
        posting = posting[np.repeat(has_pivot, np.diff(bounds))]
        passage_idx = np.repeat(np.arange(len(passage_ids)), np.diff(bounds)[has_pivot])

        is_ahead = self.item[posting] > pivot_item[passage_idx]
        ahead_passage_idx = passage_idx[is_ahead]
        ahead_posting = posting[is_ahead]
        passage_idx, posting = self._seek(
            passage_idx[~is_ahead], posting[~is_ahead], pivot_item
        )
        is_candidate = (
            np.bincount(passage_idx, self._block_max[posting], len(passage_ids))
            >= _THRESHOLD_TOLERANCE_FACTOR
        )
        should_score = is_candidate[passage_idx] & (
            self.item[posting] == pivot_item[passage_idx]
        )
        score = np.bincount(
            passage_idx[should_score],
            self.impact[posting[should_score]],
            len(passage_ids),
        )

        # If the current blocks cannot reach the threshold, skip ahead until a block ends or another list contributes.
        next_item = np.where(is_candidate, pivot_item + 1, self.n_items)
        np.minimum.at(next_item, passage_idx, self._block_end[posting] + 1)
        np.minimum.at(next_item, ahead_passage_idx, self.item[ahead_posting])
        passage_idx, posting = self._seek(passage_idx, posting, next_item)
        cursors = passage_ids[
            np.append(passage_idx, ahead_passage_idx)
        ] << _POSTING_BITS | np.append(posting, ahead_posting)
        is_hit = score >= _THRESHOLD_TOLERANCE_FACTOR
        return np.sort(cursors), (
            passage_ids[is_hit],
            pivot_item[is_hit],
            score[is_hit],
        )

    def _seek(
        self, passage_idx: np.ndarray, posting: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each cursor to or past its passage's target item, dropping cursors whose lists are exhausted."""
        target = targets[passage_idx]
        is_active = self._list_end[posting] >= target
        passage_idx = passage_idx[is_active]
        posting = posting[is_active]
        target = target[is_active]
        behind_idx = np.flatnonzero(self.item[posting] < target)
        search_keys = self.term[posting[behind_idx]] * self.n_items + target[behind_idx]
        posting[behind_idx] = self._by_term[
            np.searchsorted(self._term_then_item, search_keys)
        ]
        return passage_idx, posting

    def _maximum(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return, for each posting, the maximum value in its segment of the term-ordered postings."""
        maxima = np.empty_like(values)
        maxima[self._by_term] = ragged.reduce_and_broadcast(
            np.maximum, values[self._by_term], bounds
        )
        return maxima


def _compute_min_run_scores(
    score: np.ndarray, postings: np.ndarray, bounds: np.ndarray, run_words: int
) -> np.ndarray:
    """Return each item's minimum run score, summed over the run's distinct words. A short item is a single run."""
    lengths = np.diff(bounds)
    run_counts = np.maximum(lengths - run_words + 1, 1)
    starts = ragged.concat_ranges(bounds[:-1], run_counts)
    last_positions = np.repeat(bounds[1:] - 1, run_counts)
    words = np.sort(
        postings.astype(np.int32)[
            np.minimum(starts[:, None] + np.arange(run_words), last_positions[:, None])
        ]
    )
    totals = score[words[:, 0]]
    for prev_word, word in zip(words.T, words.T[1:]):
        totals += score[word] * (word != prev_word)
    return np.minimum.reduceat(totals, ragged.bounds_from_lengths(run_counts)[:-1])
