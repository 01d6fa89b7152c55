"""Token counting and truncation to token budgets."""

from tickloom.llm.tokens.budgets import (
    index_prefixes,
    longest_prefix_within,
    tokens_in_prefix,
    truncated,
)

__all__ = ["index_prefixes", "longest_prefix_within", "tokens_in_prefix", "truncated"]
