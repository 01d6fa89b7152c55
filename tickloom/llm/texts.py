"""Running array kernels over texts, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickloom.functions.columns import as_column
from tickloom.llm import ragged

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of some texts: text ``i`` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Texts:
    """Non-null texts as one run of UTF-8 bytes: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        self.array = texts.cast(pa.large_binary())
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.array.to_numpy(zero_copy_only=False))

    def among(self, wanted: Iterable[int]) -> np.ndarray:
        """Which bytes have one of the ``wanted`` values."""
        table = bytearray(256)
        for value in wanted:
            table[value] = 1
        return np.frombuffer(bytearray(self.data).translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """The number of marked bytes in each text."""
        return ragged.count(mask, self.bounds)

    def run_starts(self, mask: np.ndarray) -> np.ndarray:
        """Which marked bytes do not follow another marked byte of the same text."""
        starts = mask.copy()
        starts[1:] &= ~mask[:-1]
        firsts = self.bounds[self.bounds < len(mask)]
        starts[firsts] = mask[firsts]
        return starts

    def split(self, separators: np.ndarray) -> Words:
        """The runs of bytes between the marked ones."""
        inside = ~separators
        starts = self.run_starts(inside)
        letters = self.data[inside]
        coded = to_binary_array(
            letters, np.append(np.flatnonzero(starts[inside]), len(letters))
        ).dictionary_encode()
        return Words(
            coded.dictionary,
            coded.indices.to_numpy(),
            ragged.bounds_from_lengths(self.count(starts)),
        )

    @cached_property
    def spaces(self) -> np.ndarray:
        """Which bytes are ASCII white space."""
        return (self.data == ord(" ")) | (
            self.data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )

    @cached_property
    def words(self) -> Words:
        """The runs of bytes between ASCII white space."""
        return self.split(self.spaces)

    def only(self, wanted: np.ndarray) -> "Texts":
        """The marked texts, which need not be split into words again."""
        kept = Texts(self.array.filter(wanted))
        if "words" in vars(self):
            vocabulary, codes, bounds = self.words
            lengths = np.diff(bounds)
            kept.words = Words(
                vocabulary,
                codes[np.repeat(wanted, lengths)],
                ragged.bounds_from_lengths(lengths[wanted]),
            )
        return kept


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The sequences of a flat byte array as Arrow values, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut non-null texts into slices that exceed ``size`` bytes by less than one text."""
    blocks = ragged.bounds_from_lengths(pc.binary_length(texts).to_numpy())[:-1] // size
    return (
        slice(start, end) for start, end in pairwise(ragged.run_bounds(blocks).tolist())
    )


def release_freed_memory() -> None:
    """Return what Arrow and NumPy have freed to the system, or a reused worker would carry it into later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(text: Column | str = "text") -> Column:
    """A text that is safe to decode: empty if null, with U+FFFD for any bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def make_text_udf(
    kernel: Callable[[pa.Array], object], result: str
) -> Callable[[Column], Column]:
    """Make a column function of a kernel that maps a slice of texts to as many values of type ``result``.

    A kernel for a struct may return a dict of columns. Its memory follows the size of a slice, or
    of the longest text, and not that of Spark's batches.
    """
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    def typed(values, wanted: pa.DataType) -> pa.Array:
        if isinstance(values, dict):
            return pa.StructArray.from_arrays(
                [typed(values[field.name], field.type) for field in wanted], type=wanted
            )
        return (
            values.cast(wanted)
            if isinstance(values, pa.Array)
            else pa.array(values, wanted)
        )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_slices(texts):
                yield typed(kernel(texts[part]), arrow_type)
            release_freed_memory()

    run.__name__ = kernel.__name__
    return arrow_udf(run, spark_type)
