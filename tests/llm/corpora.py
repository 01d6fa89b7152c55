"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.sources.tables import table_path

Row = tuple[int | None, str | None]

CONFLICTING_COLUMN_NAMES = (
    "row doc_key count kept verdict fingerprint leader line lines line_no tokens size start length spans item_id "
    "n_tokens offset removed paragraph a.b"
).split()
_SYLLABLES = "ka lo mi ne su ta vor pel dri ung sch é ño bra zu".split()


def generate_text(seed: int, words: int = 80, line_words: int = 20) -> str:
    """Generate lines of random pseudo-words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + line_words]) + "."
        for start in range(0, words, line_words)
    )


def replace_random_words(text: str, seed: int, changes: int = 1) -> str:
    """Return the text with up to ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r "),
    (None, generate_text(904)),
    (None, None),
    (905, generate_text(905)),
    (905, generate_text(905)),
    (906, generate_text(906)),
    (906, generate_text(907)),
    (-(2**63), "one"),
    (2**63 - 1, "Two WORDS"),
    (0, generate_text(904)),
    (908, "no break wide \x1c\x00 😀😀 日本語のテキスト é İß\r\nCRLF\r\nCRLF\r\n\n\n"),
    (909, generate_text(909, words=12_000, line_words=5000)),
    (910, "x" * 30_000),
    (911, "la " * 3000),
]


def table(spark: SparkSession, rows: Iterable[Row], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' own columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs.coalesce(partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_documents(sf_dir: str, table_name: str = "documents") -> list[Row]:
    """Read a standard table as ``(id, text)`` tuples."""
    arrow_table = pq.read_table(table_path(sf_dir, table_name))
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))
