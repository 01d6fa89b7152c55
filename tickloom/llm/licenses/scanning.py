"""Scan a corpus for licence statements using only built-in Spark functions."""

import json
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tickloom.functions.columns import computed_once
from tickloom.llm.licenses.classifier import (
    NONE,
    SEPARATOR_PATTERN,
    UNKNOWN,
    Classifier,
    grams,
    is_telling,
)
from tickloom.llm.licenses.examples import generate_labelled_paragraphs
from tickloom.llm.licenses.templates import TEMPLATES
from tickloom.llm.rows import doc_key
from tickloom.llm.scratch import materialize_for_join

# Match a line feed after the end of a sentence or a blank line. Other line feeds are just line wrapping.
_PARAGRAPH_BREAK = r"\n(?<=[.!?\n][ \t\r]{0,3}\n)\s*"
_BYTES_PER_FINDING = 96


@cache
def standard_classifier() -> Classifier:
    """Return the default classifier, trained on template-generated paragraphs on the first call and then cached."""
    return Classifier.fit(generate_labelled_paragraphs())


def fit_classifier(labelled_df: DataFrame, max_paragraphs: int = 20_000) -> Classifier:
    """Train on a sample of at most ``max_paragraphs`` rows of ``text`` and ``family``, skipping nulls."""
    sample_df = (
        labelled_df.select("text", "family")
        .dropna()
        .orderBy(xxhash64("text", "family"))
        .limit(max_paragraphs)
    )
    return Classifier.fit(sample_df.collect())


def scan_licenses(
    docs: DataFrame,
    classifier: Classifier | None = None,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_template_match: float = 0.7,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, its sorted ``licenses`` and the supporting ``findings``.

    Each paragraph classified as a licence statement produces a finding with the zero-based ``paragraph``
    index, the ``predicted`` class, its ``probability`` and ``template_match``: the fraction of a template's
    n-grams present in the paragraph, maximized over the predicted family's templates. ``family`` is the
    predicted class if the classifier is confident and the match is at least ``min_template_match``, and
    ``unknown`` otherwise. Null or empty texts have no findings.
    """
    classifier = classifier or standard_classifier()
    template_grams = [
        [grams(text) for text in templates.get(family, ())]
        for family in classifier.classes
    ]
    vocabulary = sorted(
        set(classifier.weights).union(
            *(ngrams for family in template_grams for ngrams in family)
        )
    )
    feature_ids = {gram: feature_id for feature_id, gram in enumerate(vocabulary)}
    template_features = [
        [sorted(map(feature_ids.get, ngrams)) for ngrams in family if ngrams]
        for family in template_grams
    ]

    def compute_containment(template: Column) -> Column:
        return size(array_intersect(template, "features")) / size(template)

    paragraphs_df = _predict(
        _extract_features(docs, vocabulary), classifier, vocabulary
    ).filter(col("predicted") != NONE)
    family_templates = get(
        _to_literal(template_features, "array<array<array<int>>>"), "class_no"
    )
    scored_df = paragraphs_df.withColumn(
        "template_match", array_max(transform(family_templates, compute_containment))
    )
    is_confirmed = (col("probability") >= classifier.least_confidence) & (
        col("template_match") >= min_template_match
    )
    family = when(is_confirmed, col("predicted")).otherwise(UNKNOWN).alias("family")
    finding = struct("paragraph", family, "predicted", "probability", "template_match")
    findings_df = scored_df.groupBy("doc_key").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    return (
        docs.select("doc_id", doc_key().alias("doc_key"))
        .join(
            materialize_for_join(findings_df, _BYTES_PER_FINDING * size("findings")),
            "doc_key",
            "left",
        )
        .withColumn("findings", coalesce("findings", array()))
        .select(
            "doc_id",
            sort_array(array_distinct("findings.family")).alias("licenses"),
            "findings",
        )
    )


def _extract_features(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return the vocabulary indices of each paragraph's n-grams, omitting paragraphs with no match."""
    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    paragraphs_df = (
        docs.select(doc_key().alias("doc_key"), "text")
        .select(
            "doc_key",
            posexplode(split(normalized_text, _PARAGRAPH_BREAK)).alias(
                "paragraph", "content"
            ),
        )
        .transform(computed_once, words=split("content", SEPARATOR_PATTERN))
    )
    # Every n-gram contains a keyword, so bigrams only need to be built around the vocabulary's keywords.
    keywords = sorted(
        {word for gram in vocabulary for word in gram.split() if is_telling(word)}
    )
    prev_word, next_word = (
        get("words", col("position") + offset) for offset in (-1, 1)
    )
    candidate_grams = array(
        "word", concat(prev_word, lit(" "), "word"), concat("word", lit(" "), next_word)
    )
    # Safe to broadcast: the vocabulary comes from a bounded training sample and the templates, not the corpus.
    vocabulary_df = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(_to_literal(vocabulary, "array<string>")).alias("feature", "gram")
    )
    return (
        paragraphs_df.select(
            "doc_key",
            "paragraph",
            "words",
            posexplode("words").alias("position", "word"),
        )
        .filter(col("word").isin(keywords))
        .withColumn("gram", explode(candidate_grams))
        .join(broadcast(vocabulary_df), "gram")
        .groupBy("doc_key", "paragraph")
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _predict(
    paragraphs_df: DataFrame, classifier: Classifier, vocabulary: list[str]
) -> DataFrame:
    """Add the most probable class, as ``class_no`` and ``predicted``, and its softmax ``probability``."""
    weights = _to_literal(
        [classifier.weights.get(gram, []) for gram in vocabulary],
        "array<array<double>>",
    )

    def add_feature_weights(scores: Column, feature: Column) -> Column:
        return zip_with(
            scores, weights[feature], lambda score, weight: score + zeroifnull(weight)
        )

    scores = aggregate(
        "features", _to_literal(classifier.bias, "array<double>"), add_feature_weights
    )
    sum_exp = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - col("best"))
    )
    return (
        computed_once(paragraphs_df, scores=scores)
        .withColumn("best", array_max("scores"))
        .withColumn("class_no", array_position("scores", col("best")).cast("int") - 1)
        .withColumns(
            {
                "predicted": get(lit(list(classifier.classes)), "class_no"),
                "probability": 1 / sum_exp,
            }
        )
    )


def _to_literal(value: list, spark_type: str) -> Column:
    """Build an array expression that Spark constant-folds into a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), spark_type)
