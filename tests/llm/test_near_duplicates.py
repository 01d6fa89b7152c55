"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    read_documents,
    table,
)
from tests.support.compare import assert_same_rows
from tickloom.llm import near_duplicates, queries
from tickloom.llm.near_duplicates.components import find_connected_components
from tickloom.llm.near_duplicates.golay import GolayDecoder
from tickloom.llm.near_duplicates.links import find_similar_pairs

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + seed, replace_random_words(generate_text(1, words=400), seed))
        for seed in range(60)
    ),
    *(
        (200 + seed, generate_text(2).replace("k", "K", seed).replace(" ", "\t ", seed))
        for seed in range(5)
    ),
    *[(300, generate_text(3))] * 30,
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_near_duplicates(rows) -> list[list[tuple]]:
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_simhash(text)
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 2 for _, _, other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [(doc_id, text, fingerprint)])
        ]
    return groups


def get_min_doc_id(group) -> int | None:
    return min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None)


def test_golay_hashes_tolerate_one_and_two_bit_errors():
    decoder = GolayDecoder()
    words = np.random.default_rng(0).integers(1 << 23, size=3000)
    buckets = decoder.nearby(words)
    assert {len(set(indices)) for indices in buckets.tolist()} == {1, 6}
    for first_bit, second_bit in combinations(range(23), 2):
        assert (
            (decoder.index(words ^ 1 << second_bit)[:, None] == buckets)
            .any(axis=1)
            .all()
        )
        flipped_buckets = decoder.nearby(words ^ 1 << first_bit ^ 1 << second_bit)
        assert (
            (flipped_buckets[:, :, None] == buckets[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(0, 256), (1, 3), (2, 256), (2, 3), (3, 3), (4, 256), (5, 20)],
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, crowd):
    rng = random.Random(distance)
    cluster_centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(700)
    )
    fingerprints = np.unique(
        np.array(
            [rng.choice(cluster_centers) ^ mask for mask in flip_masks], np.uint64
        ).view(np.int64)
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints.tolist(), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_same_rows(
        find_similar_pairs(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            distance,
            crowd,
        ),
        expected,
    )


def test_connected_components_of_path_and_star_graphs(shuffling_spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *map(sorted, zip(path_nodes, path_nodes[1:])),
        *([leaf, 999] for leaf in range(500, 600)),
    ]
    low, high = zip(*edges)
    components_df = find_connected_components(
        shuffling_spark.createDataFrame(
            pa.table({"low": low, "high": high})
        ).repartition(4)
    )
    assert_same_rows(
        components_df,
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 500) for node in [*range(501, 600), 999]),
        ],
    )


def test_groups_match_reference_on_edge_case_rows(spark):
    actual = near_duplicates.group_near_duplicates(table(spark, ROWS)).collect()
    expected = [
        (doc_id, fingerprint, get_min_doc_id(group))
        for group in group_near_duplicates(ROWS)
        for doc_id, _, fingerprint in group
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(any_spark):
    docs = table(any_spark, ROWS)
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(get_min_doc_id(group),) for group in group_near_duplicates(ROWS)],
    )


def test_empty_table(spark):
    assert near_duplicates.group_near_duplicates(table(spark, [])).collect() == []


def test_report_on_sample_corpus(spark, sample):
    groups = group_near_duplicates(read_documents(sample))
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(group))
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample), expected)
