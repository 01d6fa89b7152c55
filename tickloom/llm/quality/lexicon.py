"""Learn the lexicon for the abuse rule from labelled documents in any language."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_remove,
    btrim,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.scratch import store, materialize_for_join
from tickloom.llm.texts import sanitize_text
from tickloom.session import release

_PHRASE_WORDS = 3
_MIN_TOXIC_RATE = 0.75
# Corresponds to a likelihood ratio of about 1,000.
_MIN_LOG_LIKELIHOOD_RATIO = 7


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    max_words: int = 10_000,
) -> list[str]:
    """Return up to ``max_words`` words that occur mostly in toxic documents, more often than expected by chance.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). About ``sample_rows`` labelled documents are read in full.
    Exact duplicates and most near duplicates are dropped, so a widely copied insult does not inflate the scores
    of the words around it. A document is toxic if any of its labels is toxic. Null ids, null labels and texts
    without words are ignored. The result is empty unless the sample has both toxic and non-toxic examples.
    Words are sorted by descending log-likelihood ratio, then alphabetically.
    """
    examples_df, totals = store(
        _sample_training_examples(docs, labels, sample_rows), toxic=count_if("toxic")
    )
    words = []
    if 0 < totals["toxic"] < totals["rows"]:
        normalized = btrim(
            translate("word", string.ascii_uppercase, string.ascii_lowercase),
            lit(string.punctuation),
        )
        counts_df = (
            examples_df.select("toxic", explode("words").alias("word"))
            .groupBy(normalized.alias("word"))
            .agg(count_if("toxic").alias("toxic"), count("*").alias("total"))
            .filter(
                (col("toxic") >= _MIN_TOXIC_RATE * col("total")) & (col("word") != "")
            )
        )
        scored_df = counts_df.select(
            "word",
            _log_likelihood_ratio(totals["toxic"] / totals["rows"]).alias("evidence"),
        )
        ranked_df = scored_df.filter(
            col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO
        ).orderBy(desc("evidence"), "word")
        words = [row.word for row in ranked_df.limit(max_words).collect()]
    release(examples_df)
    return words


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return the label and distinct ``words`` of sampled documents, deduplicated by min and max shingle hash."""
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample_df = valid_labels_df.filter(
        pmod(xxhash64("doc_id"), lit(max(valid_labels_df.count(), 1))) < sample_rows
    )
    doc_labels_df = materialize_for_join(
        sample_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    shingle_hashes = transform(
        "words", lambda _, start: xxhash64(F.slice("words", start + 1, _PHRASE_WORDS))
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(doc_labels_df, "doc_id")
        .select("toxic", array_remove(split(sanitize_text(), r"\s"), "").alias("words"))
        .select(
            "toxic",
            array_distinct("words").alias("words"),
            shingle_hashes.alias("phrases"),
        )
        .select(
            "toxic",
            "words",
            array_min("phrases").alias("lowest"),
            array_max("phrases").alias("highest"),
        )
    )
    for dedup_key in ("lowest", "highest"):
        examples_df = (
            examples_df.groupBy(dedup_key)
            .agg(F.max(struct("*")).alias("example"))
            .select("example.*")
        )
    return examples_df.select("toxic", "words").filter(size("words") > 0)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against ``base_rate``, or null if it is not higher."""
    toxic = col("toxic")
    non_toxic = col("total") - col("toxic")
    toxic_rate = toxic / col("total")
    ratio = toxic * log(toxic_rate / base_rate) + zeroifnull(
        non_toxic * log((1 - toxic_rate) / (1 - base_rate))
    )
    return when(toxic_rate > base_rate, ratio)
