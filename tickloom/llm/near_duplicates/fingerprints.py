"""SimHash text fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tickloom.llm.texts import Texts, make_text_udf, sanitize_text

_SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words``
    words is treated as a single shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    def compute_fingerprints(array: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                _compute_simhash(_hash_shingles(doc_text, shingle_words))
                for doc_text in Texts(array)
            ]
        )

    return make_text_udf(compute_fingerprints, "bigint")(sanitize_text(text))


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def _compute_simhash(hashes: np.ndarray) -> np.ndarray:
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)
