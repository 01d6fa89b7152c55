"""Quality filtering with a short-circuiting cascade of rules.

A document is kept only if it passes every rule, so rule order affects the cost but not which
documents are kept. Rules are profiled on a sample, and those with the most rejections per second
run first. Each rule is evaluated only on documents that passed all earlier rules.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickloom.llm.quality.rules import STANDARD_RULES, Measure, Rule
from tickloom.llm.texts import Texts, make_text_udf, sanitize_text


@dataclass(frozen=True)
class Step:
    """A rule, its estimated cost in seconds per document, and its rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in execution order. A cascade can be reused across tables."""

    steps: tuple[Step, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = STANDARD_RULES,
        sample_rows: int = 2000,
    ) -> "Cascade":
        """Order ``rules`` by profiling each one on a random sample of about ``sample_rows`` documents."""

        def profile_rules(array: pa.Array) -> dict:
            rejected, seconds = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejected.append(rule.rejects(Texts(array), {}))
                seconds.append((time.thread_time() - start_time) / len(array))
            return {
                "rejected": np.transpose(rejected).tolist(),
                "seconds": [seconds] * len(array),
            }

        sample_df = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
        profile_udf = make_text_udf(
            profile_rules, "rejected array<boolean>, seconds array<double>"
        )
        profiles = [
            row[0] for row in sample_df.select(profile_udf(sanitize_text())).collect()
        ]
        if not profiles:
            return cls(tuple(Step(rule, 0.0, 0.0) for rule in rules))
        rejected, seconds = zip(*profiles)
        return cls.ordered(rules, np.array(rejected), np.mean(seconds, axis=0))

    @classmethod
    def ordered(
        cls, rules: Sequence[Rule], rejected: np.ndarray, costs: np.ndarray
    ) -> "Cascade":
        """Order rules greedily, given a document-by-rule rejection matrix and the cost of each rule.

        Low-quality documents often fail several rules, so each rejection rate is computed only over
        documents that passed the earlier rules. Ties go to the cheaper rule.
        """
        remaining, steps = list(range(len(rules))), []
        while remaining:
            rejection_rates = rejected.sum(axis=0) / max(len(rejected), 1)
            best = max(
                remaining,
                key=lambda i: (rejection_rates[i] / max(costs[i], 1e-12), -costs[i]),
            )
            steps.append(
                Step(rules[best], float(costs[best]), float(rejection_rates[best]))
            )
            remaining.remove(best)
            rejected = rejected[~rejected[:, best]]
        return cls(tuple(steps))

    def judge(
        self, docs: DataFrame, report_measures: Sequence[Measure] = ()
    ) -> DataFrame:
        """Return ``doc_id``, the ``report_measures`` counts, ``kept`` and ``rejected_by`` for each input row.

        ``rejected_by`` is the name of the first rule the text fails. The reported counts are computed for
        every text and reused by the rules. All counts are zero for null or empty text.
        """
        return docs.select(
            "doc_id", self._verdict(report_measures).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that pass every rule, preserving all columns."""
        return docs.filter(self._verdict(())["kept"])

    def first_broken(
        self, texts: Texts, measure_cache: dict[Measure, np.ndarray]
    ) -> np.ndarray:
        """Return the name of the first rule each text fails, or None if it passes all rules."""
        rejected_by = np.full(len(texts), None)
        active_indices = np.arange(len(texts))
        for step in self.steps:
            passed = ~step.rule.rejects(texts, measure_cache)
            rejected_by[active_indices[~passed]] = step.rule.name
            if not passed.any():
                break
            if not passed.all():
                texts = texts.only(passed)
                active_indices = active_indices[passed]
                measure_cache = {
                    measure: counts[passed] for measure, counts in measure_cache.items()
                }
        return rejected_by

    def _verdict(self, report_measures: Sequence[Measure]) -> Column:
        def run_cascade(array: pa.Array) -> dict:
            texts = Texts(array)
            measure_cache = {measure: measure(texts) for measure in report_measures}
            columns = {
                measure.__name__: counts for measure, counts in measure_cache.items()
            }
            rejected_by = pa.array(self.first_broken(texts, measure_cache), pa.string())
            return columns | {"kept": rejected_by.is_null(), "rejected_by": rejected_by}

        measure_fields = "".join(
            f"{measure.__name__} bigint, " for measure in report_measures
        )
        return make_text_udf(
            run_cascade, f"{measure_fields}kept boolean, rejected_by string"
        )(sanitize_text())
