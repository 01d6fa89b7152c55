"""Tests for near-duplicate line removal against a brute-force pairwise Jaccard reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import monotonically_increasing_id, size

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    read_documents,
    table,
)
from tests.support.compare import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.rows import doc_key
from tickloom.llm.similar_lines import (
    candidates,
    removal,
    remove_similar_lines,
    sketches,
)
from tickloom.session import materialize


def reference_remove_similar_lines(ordered_rows, threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = frozenset(line.encode().split())
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in find_candidate_lines(words, seen_word_sets)
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_word_sets.add(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            removed_indices,
        )
    return [results[row] for row in ordered_rows]


def find_candidate_lines(words: frozenset, seen_word_sets: set):
    return (other for other in seen_word_sets if 4 * len(words & other) >= len(words))


def assert_matches_reference(spark, rows, threshold: str) -> None:
    docs = table(spark, rows)
    ordered_rows = list(
        map(tuple, docs.orderBy(doc_key()).select("doc_id", "text").collect())
    )
    result = remove_similar_lines(docs, float(threshold))
    assert result.columns == [*docs.columns, "removed_lines"]
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"),
        reference_remove_similar_lines(ordered_rows, Fraction(threshold)),
    )


def test_removes_near_duplicates_of_earlier_lines(spark):
    rows = [
        (3, "a b c d e f\n\nx y z\nd c b a a\n"),
        (2, "a b c d e\nx y z w"),
        (-1, "a b c d\n\nhello\nhello"),
        (None, "hello\nHello"),
    ]
    assert_same_rows(
        remove_similar_lines(table(spark, rows)).select(
            "doc_id", "text", "removed_lines"
        ),
        [
            (-1, "a b c d\n\nhello", [3]),
            (2, "x y z w", [0]),
            (3, "\nx y z\n", [0, 3]),
            (None, "Hello", [0]),
        ],
    )


def test_splits_words_on_ascii_whitespace_only(spark):
    separators = [
        " ",
        "\t",
        "\v",
        "\f",
        "\r",
        " \t  ",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
    ]
    text = "\n".join(separator.join("abcde") + separator for separator in separators)
    assert remove_similar_lines(table(spark, [(1, text)])).first().removed_lines == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_matches_reference_on_small_vocabulary(spark, threshold):
    rng = random.Random(1)
    lines = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 18)))
        for _ in range(600)
    ]
    assert_matches_reference(
        spark,
        [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)],
        threshold,
    )


def test_matches_reference_on_edge_cases_and_near_duplicate_clusters(shuffling_spark):
    variants = [
        (seed, replace_random_words(generate_text(1, words=60), seed, changes=seed % 9))
        for seed in range(150)
    ]
    long_variants = [
        (
            200 + seed,
            replace_random_words(generate_text(2, 900, 900), seed, changes=40 * seed),
        )
        for seed in range(5)
    ]
    assert_matches_reference(
        shuffling_spark,
        [*EDGE_CASE_ROWS, *variants, *variants[:20], *long_variants],
        "0.8",
    )


def test_finds_cluster_representatives_without_fetching_every_member(
    spark, monkeypatch
):
    template = " ".join(f"word{i}" for i in range(40))
    threshold = Fraction(4, 5)
    docs = table(
        spark, [(doc_id, f"{template} own{doc_id}") for doc_id in range(100, 0, -1)]
    )
    lines = materialize(
        sketches.sketch_lines(docs, threshold).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )
    semi_join_counts = []
    original_join = type(lines).join

    def counting_join(left, right, on, how=None):
        joined = original_join(left, right, on, how)
        if how == "left_semi":
            semi_join_counts.append(joined.count())
        return joined

    monkeypatch.setattr(type(lines), "join", counting_join)
    assert (
        candidates.family_candidates(lines, threshold)
        .select("line_id")
        .distinct()
        .count()
        == 99
    )
    assert 0 < sum(semi_join_counts) < 10


def test_variants_with_unique_words_avoid_all_pairs_comparison(spark, monkeypatch):
    template = " ".join(f"word{i}" for i in range(40))
    n_variants = 600
    docs = table(
        spark,
        [
            (doc_id, f"{template} a{doc_id} b{doc_id} c{doc_id}")
            for doc_id in range(n_variants)
        ],
    )
    pair_counts = []
    original_verified = removal._verified
    monkeypatch.setattr(
        removal,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verified(pairs, *args),
    )
    result = remove_similar_lines(docs).select("doc_id", "removed_lines")
    assert_same_rows(
        result, [(doc_id, [0] if doc_id else []) for doc_id in range(n_variants)]
    )
    assert sum(pair_counts) < 10 * n_variants


def test_sketches_of_unrelated_lines_are_written_once(spark, monkeypatch):
    docs = table(
        spark,
        [
            (doc_id, " ".join(f"{letter}{doc_id}" for letter in "abcdefgh"))
            for doc_id in range(50)
        ],
    )
    written_row_counts = []
    original_store = removal.store

    def counting_store(df):
        stored_df, metrics = original_store(df)
        if "prefix" in df.columns:
            written_row_counts.append(metrics["rows"])
        return stored_df, metrics

    monkeypatch.setattr(removal, "store", counting_store)
    assert remove_similar_lines(docs).filter(size("removed_lines") > 0).isEmpty()
    assert sum(written_row_counts) == 50


def test_hash_collisions_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_HASH_BITS", 2)
    rng = random.Random(2)
    lines = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 18)))
        for _ in range(200)
    ]
    assert_matches_reference(
        spark, [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)], "0.8"
    )


def test_empty_table(spark):
    assert remove_similar_lines(table(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_reference_without_python_udfs(
    spark, small_sample, needs_python
):
    expected = reference_remove_similar_lines(
        sorted(read_documents(small_sample)), Fraction(4, 5)
    )
    report = queries.deduplicated_lines(spark, small_sample)
    assert_same_rows(report, [(*row, len(row[2])) for row in expected])
    assert not needs_python(report)
