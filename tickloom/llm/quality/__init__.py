"""Rule-based quality filtering."""

from tickloom.llm.quality.cascade import Cascade
from tickloom.llm.quality.lexicon import learn_abusive_words
from tickloom.llm.quality.rules import STANDARD_RULES, Rule, standard_rules

__all__ = ["STANDARD_RULES", "Cascade", "Rule", "learn_abusive_words", "standard_rules"]
