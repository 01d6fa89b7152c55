"""Line deduplication using an exact set-similarity join."""

from tickloom.llm.similar_lines.removal import remove_similar_lines

__all__ = ["remove_similar_lines"]
