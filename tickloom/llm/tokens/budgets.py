"""Token counts, budgets and truncation based on a precomputed index of prefix counts.

Only :func:`index_prefixes` needs a tokenizer. Its ``token_steps`` column stores one token count delta
per character as a highly compressible byte, which is enough to query any prefix or budget later.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, substring

from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.texts import Texts, make_text_udf, sanitize_text
from tickloom.llm.tokens.chunks import read_tokenizer_json
from tickloom.llm.tokens.prefix_counts import CountDeltaEncoder


def index_prefixes(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Add ``n_tokens`` and ``token_steps`` columns, replacing any existing columns with those names.

    For each of ``budgets``, the result of :func:`longest_prefix_within` is added in the same pass as
    ``chars_within_<budget>``. BOS and EOS tokens are not counted. Null or empty text has no tokens and no steps.
    """
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, CountDeltaEncoder(read_tokenizer_json(tokenizer_file))
    )
    budget_by_column = {f"chars_within_{budget}": budget for budget in budgets}
    column_types = {"n_tokens": "bigint", "token_steps": "binary"} | dict.fromkeys(
        budget_by_column, "bigint"
    )

    def count_prefixes(texts: pa.Array) -> dict:
        steps = broadcast_encoder.value.code(Texts(texts))
        prefix_lengths = {
            name: [
                _longest_prefix_within_budget(row_steps, budget) for row_steps in steps
            ]
            for name, budget in budget_by_column.items()
        }
        return {
            "n_tokens": _total_token_counts(steps),
            "token_steps": steps.array,
        } | prefix_lengths

    index = make_text_udf(
        count_prefixes, ", ".join(map(" ".join, column_types.items()))
    )(sanitize_text())
    return docs.withColumns({name: index[name] for name in column_types})


def tokens_in_prefix(
    num_chars: Column | int, steps: Column | str = "token_steps"
) -> Column:
    """Return the token count of the first ``num_chars`` code points encoded in isolation, or 0 for null input."""

    @arrow_udf("bigint")
    def sum_steps(steps: pa.Array) -> pa.Array:
        return pa.array(_total_token_counts(Texts(steps.fill_null(b""))), pa.int64())

    return sum_steps(substring(steps, lit(1), lit(num_chars).cast("int")))


def longest_prefix_within(
    budget: Column | int, steps: Column | str = "token_steps"
) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens, or 0 for null input.

    Appending a character can lower the token count, so the result may extend past the first prefix over budget.
    """

    @arrow_udf("bigint")
    def find_prefix_lengths(steps: pa.Array, budgets: pa.Array) -> pa.Array:
        lengths = map(
            _longest_prefix_within_budget,
            Texts(steps.fill_null(b"")),
            budgets.fill_null(0).to_pylist(),
        )
        return pa.array(list(lengths), pa.int64())

    return find_prefix_lengths(steps, lit(budget).cast("bigint"))


def truncated(
    budget: Column | int,
    text: Column | str = "text",
    steps: Column | str = "token_steps",
) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return substring(
        sanitize_text(text), lit(1), longest_prefix_within(budget, steps).cast("int")
    )


def _total_token_counts(steps: Texts) -> list[int]:
    return [np.frombuffer(row_steps, np.int8).sum() for row_steps in steps]


def _longest_prefix_within_budget(steps: bytes, budget: int) -> int:
    return (
        np.flatnonzero(np.frombuffer(steps, np.int8).cumsum() <= budget).max(initial=-1)
        + 1
    )
