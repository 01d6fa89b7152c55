"""Compute the per-line sketches used by the similarity join's filters."""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    ltrim,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import computed_once
from tickloom.llm.rows import doc_key, doc_sort_key

DIGEST_COLUMNS = ["digest_high", "digest_low"]

_COUNTERS_PER_DOCUMENT = 8
_MAX_COUNTERS = 1 << 22
# A token is a positive 32-bit integer: the word's frequency level in the high bits, then part of its hash.
_FREQUENCY_LEVELS = 64
_HASH_BITS = 25
_OTHER_WHITESPACE = "\t\v\f\r"
# Above this word count, 64 parity bits can no longer distinguish similar lines from unrelated ones.
_SHORT_LINE_WORDS = 64


def split_lines(text: Column | str) -> Column:
    """Split a text into lines on line feeds."""
    return split(text, "\n")


def split_words(line_col: str) -> Column:
    """Split a line into words on ASCII whitespace."""
    return array_remove(split(_normalize_whitespace(line_col), " "), "")


def sketch_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per non-blank line with its location (``place``) and a digest and sketch of its distinct words.

    The 96-bit digest is stored in ``DIGEST_COLUMNS``. The sketch is the word set's ``size``, ``prefix`` and ``parity``.
    The prefix holds enough of the rarest words that any two similar lines share one. Each word flips one parity bit,
    so the Hamming distance between two bitmaps is a lower bound on the number of differing words. Long lines also
    have a ``half_parity``, which covers only half of all possible words.
    ``doc_order`` is the document's numeric sort key, which is cheaper to aggregate than ``place``.
    """
    num_counters = min(
        1 << (docs.count() * _COUNTERS_PER_DOCUMENT).bit_length(), _MAX_COUNTERS
    )
    # Without computed_once, Spark could inline the key expression and rehash the whole text for every line.
    lines = (
        computed_once(
            docs.select("doc_id", "text"), doc_key=doc_key(), doc_order=doc_sort_key()
        )
        .select(
            "doc_key",
            "doc_order",
            posexplode(split_lines(_normalize_whitespace("text"))).alias(
                "line_no", "line"
            ),
        )
        .filter(ltrim("line") != "")
        .select(struct("doc_key", "line_no").alias("place"), "doc_order", "line")
    )

    def to_token(word_hash: Column) -> Column:
        frequency_bits = shiftleft(
            get("commonness", _counter_index(word_hash, num_counters)), _HASH_BITS
        )
        # Spark sorts an array much faster when its elements are non-nullable.
        return zeroifnull(
            frequency_bits.bitwiseOR(
                shiftrightunsigned(word_hash, 64 - _HASH_BITS).cast("int")
            )
        )

    # Lambdas are interpreted (no codegen), so hash each word once and pass only distinct hashes to later lambdas.
    word_hashes = array_distinct(
        transform(split("line", " "), lambda word: xxhash64(word))
    )
    hashed = computed_once(
        lines.withColumn("parts", word_hashes),
        hashes=array_remove("parts", xxhash64(lit(""))),
    )
    # Add the array right before its only use so that it is inlined into the lambda, not copied into every row.
    hashed = hashed.withColumn("commonness", _log_word_frequencies(docs, num_counters))
    # Words that map to the same token are still counted separately, so collisions can only add candidates.
    tokenized = hashed.withColumn("tokens", sort_array(transform("hashes", to_token)))
    size = F.size("tokens")
    max_mismatches = floor(
        size.cast("bigint")
        * (threshold.denominator - threshold.numerator)
        / threshold.denominator
    )
    return tokenized.select(
        "place",
        "doc_order",
        xxhash64("hashes").alias("digest_high"),
        F.hash("tokens").alias("digest_low"),
        size.alias("size"),
        F.slice("tokens", 1, max_mismatches.cast("int") + 1).alias("prefix"),
        _parity_bitmap("tokens").alias("parity"),
        when(
            size > _SHORT_LINE_WORDS,
            _parity_bitmap("filter(tokens, token -> token & 64 = 0)"),
        ).alias("half_parity"),
    )


def _log_word_frequencies(docs: DataFrame, num_counters: int) -> Column:
    """Return an array with the log-scaled number of words in the corpus that hash to each counter.

    Its size is bounded, so tasks can use it as a lookup table instead of joining every word with its count. Hash
    collisions overestimate word frequencies, but the similarity join is exact under any word ordering.
    """
    lines = docs.select(
        explode(split_lines(_normalize_whitespace("text"))).alias("line")
    )
    words = lines.select(explode(split("line", " ")).alias("word"))
    word_counters = words.filter("word != ''").select(
        _counter_index(xxhash64("word"), num_counters)
    )
    all_counters = docs.sparkSession.range(num_counters).select(
        col("id").cast("int").alias("counter")
    )
    counts = all_counters.union(word_counters).groupBy("counter").count()
    level = least(floor(2 * log2("count")), lit(_FREQUENCY_LEVELS - 1))
    entries = sort_array(collect_list(col("counter") * _FREQUENCY_LEVELS + level))
    return counts.agg(
        transform(entries, lambda entry: (entry % _FREQUENCY_LEVELS).cast("tinyint"))
    ).scalar()


def _normalize_whitespace(text: str) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces, since splitting on one character is much faster."""
    has_other_whitespace = reduce(
        or_, (col(text).contains(char) for char in _OTHER_WHITESPACE)
    )
    return when(
        has_other_whitespace, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(col(text))


def _counter_index(word_hash: Column, num_counters: int) -> Column:
    return word_hash.bitwiseAND(num_counters - 1).cast("int")


def _parity_bitmap(tokens_expr: str) -> Column:
    """XOR one bit per token into a 64-bit bitmap. The shift uses only the lowest six bits of each token."""
    return expr(
        f"aggregate({tokens_expr}, 0L, (bits, token) -> bits ^ shiftleft(1L, token))"
    )
