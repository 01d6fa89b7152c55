"""Pack tokenized documents into fixed-length sequences."""

from tickloom.llm.packing.sequences import assemble, cut_pieces, place_pieces

__all__ = ["assemble", "cut_pieces", "place_pieces"]
