"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing."""

from tickloom.llm.near_duplicates.fingerprints import simhash
from tickloom.llm.near_duplicates.groups import (
    drop_near_duplicates,
    group_near_duplicates,
)

__all__ = ["drop_near_duplicates", "group_near_duplicates", "simhash"]
