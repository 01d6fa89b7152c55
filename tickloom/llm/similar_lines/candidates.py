"""Generate candidate pairs of similar lines using prefix, length, positional and parity filters.

The input is a DataFrame of distinct lines, each with a ``line_id``, the location of its first occurrence (``place``),
that document's ``doc_order`` and the line's sketch.
A candidate pair has the locations ``earlier`` and ``later``, and the ``line_id`` of the later line.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.scratch import store, materialize_for_join

_FAMILY_KEYS = 3
_LARGE_FAMILY = 16
_SKETCH_SIZE_BYTES = 64
_INITIAL_CANDIDATES = 4
_CANDIDATE_GROWTH_FACTOR = 32


def find_candidate_line_ids(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``line_id`` of each line that passes the filters with another. The semi join stops at the first match."""
    postings = _explode_prefixes(lines)
    join_condition = _candidate_filter(threshold) & (
        col("a.line_id") != col("b.line_id")
    )
    candidates = postings.alias("a").join(
        postings.hint("merge").alias("b"), join_condition, "left_semi"
    )
    return candidates.select("line_id").distinct()


def iter_search_passes(
    lines: DataFrame, threshold: Fraction
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield progressively wider search passes, each a function that pairs still-unmatched lines with earlier lines.

    One match is enough to remove a line, so it is first compared with a few lines that share a prefix token, and with
    more only if none is similar. A line that never matches is compared with every earlier line that passes the filters.
    """
    yield partial(family_candidates, threshold=threshold)
    token_counts = (
        _explode_prefixes(lines).groupBy("token").agg(count("*").alias("crowd"))
    )
    frequent_tokens, metrics = store(
        token_counts.filter(col("crowd") > _INITIAL_CANDIDATES), largest=F.max("crowd")
    )
    frequent_tokens = materialize_for_join(frequent_tokens)
    rounds = range(_INITIAL_CANDIDATES)
    while rounds.start < (metrics["largest"] or 1):
        yield partial(
            _find_candidates_in_rounds,
            lines=lines,
            crowds=frequent_tokens,
            turns=rounds,
            threshold=threshold,
        )
        rounds = range(rounds.stop, rounds.stop * _CANDIDATE_GROWTH_FACTOR)


def family_candidates(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each line with the earliest line of similar size for each of a few of its prefix tokens.

    A ``family`` is a blocking key made of a token and a size bucket. This matches most variants of a heavily
    duplicated line in linear time. Small families are left to the later passes of :func:`iter_search_passes`.
    """
    size_bucket = floor(log2("size") + col("token") % 8 / 8)
    keyed_lines = lines.withColumn(
        "token", explode(F.slice(sort_array("prefix"), 1, _FAMILY_KEYS))
    )
    keyed_lines = keyed_lines.withColumn("family", xxhash64("token", size_bucket))
    families = keyed_lines.groupBy("family").agg(
        count("*").alias("members"), F.min("doc_order").alias("doc_order")
    )
    large_families = families.filter(col("members") >= _LARGE_FAMILY).drop("members")
    # The share of large families grows with the corpus, so only fetch the lines of each family's first document.
    first_doc_lines = keyed_lines.join(
        materialize_for_join(large_families), ["family", "doc_order"], "left_semi"
    )
    earliest_lines = first_doc_lines.groupBy("family").agg(
        F.min(struct("place", "size", "parity", "half_parity")).alias("first")
    )
    return (
        keyed_lines.alias("a")
        .join(
            materialize_for_join(
                earliest_lines.select("family", "first.*"), lit(_SKETCH_SIZE_BYTES)
            ).alias("b"),
            "family",
        )
        .filter(
            _parity_filter(threshold)
            & _length_filter(threshold)
            & (col("b.place") < col("a.place"))
        )
        .select(
            col("b.place").alias("earlier"), col("a.place").alias("later"), "line_id"
        )
        .distinct()
    )


def _find_candidates_in_rounds(
    unmatched: DataFrame,
    lines: DataFrame,
    crowds: DataFrame,
    turns: range,
    threshold: Fraction,
) -> DataFrame:
    """Pair ``unmatched`` lines with the earlier ``lines``, matched or not, that are assigned to a round in ``turns``.

    Lines that share a token are hashed into as many rounds as there are such lines (the ``crowd`` column of ``crowds``).
    """

    def get_postings(df: DataFrame) -> DataFrame:
        postings = (
            _explode_prefixes(df).join(crowds, "token", "left").fillna({"crowd": 1})
        )
        return postings.filter(col("crowd") > turns.start)

    # A line has the same relative position under all of its tokens, so they mostly produce the same pairs.
    round_index = floor(
        shiftrightunsigned(xxhash64("place"), 32) / 2**32 * col("crowd")
    )
    round_postings = get_postings(lines).filter(
        round_index.between(turns.start, turns.stop - 1)
    )
    return (
        get_postings(unmatched)
        .alias("a")
        .join(
            round_postings.hint("merge").alias("b"),
            _candidate_filter(threshold) & (col("b.place") < col("a.place")),
        )
        .select(
            col("b.place").alias("earlier"), col("a.place").alias("later"), "a.line_id"
        )
        .distinct()
    )


def _explode_prefixes(lines: DataFrame) -> DataFrame:
    postings = lines.select("*", posexplode("prefix").alias("position", "token"))
    return postings.withColumn("remaining", col("size") - col("position")).drop(
        "prefix", "position"
    )


def _candidate_filter(threshold: Fraction) -> Column:
    same_token = col("a.token") == col("b.token")
    return (
        same_token
        & _parity_filter(threshold)
        & _length_filter(threshold)
        & _positional_filter(threshold)
    )


def _length_filter(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"{denominator}L * least(a.size, b.size) >= {numerator}L * greatest(a.size, b.size)"
    )


def _positional_filter(threshold: Fraction) -> Column:
    """Check that, from their rarest shared token onward, both lines have enough tokens to reach the required overlap."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"{denominator + numerator}L * least(a.remaining, b.remaining) >= {numerator}L * (a.size + b.size)"
    )


def _parity_filter(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    half_xor = "zeroifnull(a.half_parity ^ b.half_parity)"
    hamming_distance = (
        f"bit_count({half_xor}) + bit_count(a.parity ^ b.parity ^ {half_xor})"
    )
    upper_bound = f"{denominator - numerator}L * (a.size + b.size)"
    # The first predicate is implied by the second, but it is cheaper and already rejects nearly every pair.
    predicates = (
        f"{denominator + numerator}L * ({bits}) <= {upper_bound}"
        for bits in ("bit_count(a.parity ^ b.parity)", hamming_distance)
    )
    return expr(" AND ".join(predicates))
