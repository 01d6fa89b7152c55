"""Text statistics used by the quality rules. Each measure maps a batch of texts to one integer per text.

Words are delimited by ASCII whitespace and lines by newlines. Blank lines are ignored.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import ragged
from tickloom.llm.texts import Texts

# Characters typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"


def n_words(texts: Texts) -> np.ndarray:
    """Count words."""
    return texts.count(texts.run_starts(~texts.spaces))


def word_chars(texts: Texts) -> np.ndarray:
    """Count non-whitespace code points."""
    is_continuation_byte = texts.data & 0xC0 == 0x80
    return np.diff(texts.bounds) - texts.count(texts.spaces | is_continuation_byte)


def n_symbols(texts: Texts) -> np.ndarray:
    """Count characters typical of markup, tables and spam."""
    return texts.count(texts.among(_SYMBOLS))


def n_capitals(texts: Texts) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return texts.count((texts.data >= ord("A")) & (texts.data <= ord("Z")))


def n_digits(texts: Texts) -> np.ndarray:
    """Count ASCII digits."""
    return texts.count((texts.data >= ord("0")) & (texts.data <= ord("9")))


def n_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines."""
    return np.array([len(_non_blank_lines(text)) for text in texts], np.int64)


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count lines that duplicate an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in map(_non_blank_lines, texts)],
        np.int64,
    )


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count words covered by a trigram that occurs more than once in the same text."""
    vocabulary, codes, bounds = texts.words
    text_ids = ragged.segment_ids(bounds)
    ngram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[ngram_starts]
    for offset in range(3):
        ngram_ids = ragged.factorize(
            ngram_ids * len(vocabulary) + codes[ngram_starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_starts = ngram_starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[ngram_starts[:, None] + np.arange(3)] = True
    return ragged.count(is_covered, bounds)


def top_word_count(texts: Texts) -> np.ndarray:
    """Count occurrences of the most frequent word."""
    vocabulary, codes, bounds = texts.words
    text_word_keys, counts = np.unique(
        ragged.segment_ids(bounds) * len(vocabulary) + codes, return_counts=True
    )
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_word_keys // max(len(vocabulary), 1), counts)
    return max_counts


def make_word_counter(words: Iterable[str]) -> Callable[[Texts], np.ndarray]:
    """Return a measure that counts occurrences of ``words``, ignoring ASCII case and surrounding punctuation."""
    lexicon = pc.ascii_lower(pa.array(words, pa.large_string()))

    def n_listed_words(texts: Texts) -> np.ndarray:
        vocabulary, codes, bounds = texts.words
        normalized = pc.ascii_trim(
            pc.ascii_lower(vocabulary.view(pa.large_string())), string.punctuation
        )
        return ragged.count(
            pc.is_in(normalized, lexicon).to_numpy(zero_copy_only=False)[codes], bounds
        )

    return n_listed_words


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]
