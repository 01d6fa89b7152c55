"""Exact substring deduplication with suffix arrays."""

from tickloom.llm.repeats.removal import remove_repeats

__all__ = ["remove_repeats"]
