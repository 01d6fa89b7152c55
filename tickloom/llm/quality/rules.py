"""Quality rules defined as thresholds on a count or on the ratio of two counts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from tickloom.llm.quality import measures
from tickloom.llm.texts import Texts

Measure = Callable[[Texts], np.ndarray]

# Common English insults.
_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic "
    "scum scumbag stupid trash vermin worthless"
).split()


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure``, divided by ``per`` if given, is below ``least`` or above ``most``.

    Counts up to ``allowance`` are exempt from the upper threshold, so a short text is not rejected for one word.
    """

    name: str
    measure: Measure
    per: Measure | None = None
    least: float = 0
    most: float | None = None
    allowance: int = 0

    def rejects(
        self, texts: Texts, measure_cache: dict[Measure, np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the texts that fail this rule. Missing counts are added to ``measure_cache``."""
        for measure in filter(None, (self.measure, self.per)):
            if measure not in measure_cache:
                measure_cache[measure] = measure(texts)
        count = measure_cache[self.measure]
        denominator = measure_cache.get(self.per, 1)
        too_low = count < self.least * denominator
        return (
            too_low
            if self.most is None
            else too_low | (count > np.maximum(self.most * denominator, self.allowance))
        )


TOO_SHORT = Rule("too_short", measures.n_words, least=50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", measures.n_repeat_words, per=measures.n_words, most=0.5
)

_STRUCTURAL_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        measures.n_dup_lines,
        per=measures.n_lines,
        most=0.3,
        allowance=2,
    ),
    Rule("dominant_word", measures.top_word_count, per=measures.n_words, most=0.25),
    Rule(
        "odd_word_length", measures.word_chars, per=measures.n_words, least=3, most=10
    ),
    Rule("symbols", measures.n_symbols, per=measures.n_words, most=0.1),
    Rule("digits", measures.n_digits, per=measures.word_chars, most=0.3),
    Rule("shouting", measures.n_capitals, per=measures.word_chars, most=0.4),
)


def standard_rules(abusive_words: Iterable[str] = ()) -> tuple[Rule, ...]:
    """Return rules that reject short, repetitive, noisy or abusive text (English insults plus ``abusive_words``)."""
    count_abusive_words = measures.make_word_counter([*_INSULTS, *abusive_words])
    return (
        *_STRUCTURAL_RULES,
        Rule(
            "abuse", count_abusive_words, per=measures.n_words, most=0.005, allowance=1
        ),
    )


STANDARD_RULES = standard_rules()
