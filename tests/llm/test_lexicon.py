"""Tests for learning a lexicon of abusive words from labels. The abusive words here are synthetic."""

import numpy as np

from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, generate_text, table
from tickloom.llm.quality import Cascade, learn_abusive_words, measures, standard_rules
from tickloom.llm.quality.rules import TOO_SHORT
from tickloom.llm.tables import SCHEMAS, load


def test_learns_only_abusive_words_despite_duplicates_and_edge_cases(spark):
    clean_rows = [(seed, generate_text(seed)) for seed in range(100)]
    toxic_rows = [
        (seed, f'{generate_text(seed)} Blorg! "zärk",') for seed in range(100, 108)
    ]
    duplicate_rows = [
        (seed, replace_random_words(toxic_rows[0][1], seed, changes=seed % 2))
        for seed in range(200, 230)
    ]
    label_rows = [(row[0], 0) for row in clean_rows + EDGE_CASE_ROWS] + [
        (row[0], 1) for row in toxic_rows + duplicate_rows
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (100, 0), (1, None), (None, 1)], SCHEMAS["labels"]
    )
    docs = table(spark, clean_rows + toxic_rows + duplicate_rows + EDGE_CASE_ROWS)
    assert learn_abusive_words(docs, labels_df) == ["blorg", "zärk"]
    assert learn_abusive_words(docs, labels_df.filter("toxic = 1")) == []
    assert learn_abusive_words(table(spark, []), labels_df.limit(0)) == []


def test_learned_words_filter_held_out_toxic_documents(spark, large_sample):
    docs = load(spark, large_sample, "documents")
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    rules = standard_rules(
        learn_abusive_words(docs, labels_df.filter("doc_id % 4 > 0"))
    )
    long_enough_df = (
        Cascade.fit(docs, rules)
        .judge(docs, [measures.n_words])
        .filter(f"n_words >= {TOO_SHORT.least}")
    )
    holdout_df = long_enough_df.join(
        labels_df.filter("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    )
    is_toxic, is_kept = np.array(holdout_df.select("toxic", "kept").collect(), bool).T
    assert is_kept[is_toxic].mean() < 0.1
    assert is_kept[~is_toxic].mean() > 0.99
