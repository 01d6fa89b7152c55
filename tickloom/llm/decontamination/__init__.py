"""Detect and remove documents that contain benchmark test items."""

from tickloom.llm.decontamination.matching import Criteria
from tickloom.llm.decontamination.scanning import (
    drop_contaminated,
    find_test_items,
    split_items,
)

__all__ = ["Criteria", "drop_contaminated", "find_test_items", "split_items"]
