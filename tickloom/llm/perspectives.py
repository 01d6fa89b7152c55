"""Convert multi-speaker conversations into one training example per speaker.

In each example, one speaker is the assistant and the others are named users. Only the
assistant's messages contribute to the loss. Examples are rendered in ChatML format.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm import ragged
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.texts import Texts, iter_slices, sanitize_text
from tickloom.llm.tokens.chunks import read_tokenizer_json
from tickloom.llm.tokens.encoding import ID_BYTES, TokenIdEncoder
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import row_index, running_sum, with_running_columns

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, max_messages: int = 512, max_chars: int = 1_000_000
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and ``role``, which is the speaker's name or ``system``.
    The result has ``conv_id``, ``first_message``, ``perspective``, ``messages`` (``role``, ``name``,
    ``content``, ``train``), the rendered ``text``, and ``loss_spans``: the half-open code point range of
    each assistant message, including its end delimiter.

    To bound row size, conversations are split into chunks at message boundaries, every ``max_messages``
    messages and every ``max_chars`` characters. Each chunk is rendered once per speaker in that chunk, and
    ``first_message`` is the index of its first message. A chunk with only system messages produces no rows.

    Messages are ordered by ``turn`` (nulls first), then role, then text hash. Duplicate rows are dropped.
    Rows with a null ``conv_id`` form one conversation, a null or blank role becomes the speaker ``unknown``,
    and null text is treated as empty. Delimiters in texts and names are escaped to prevent message injection.
    """
    if min(max_messages, max_chars) < 1:
        raise ValueError("A part must have room for a message")
    speaker = (
        when(col("role").rlike(r"\S"), col("role"))
        .otherwise(UNKNOWN_SPEAKER)
        .alias("speaker")
    )
    content = replace(sanitize_text(), lit("<|"), lit("< |")).alias("content")
    cleaned_df = turns.select(
        "conv_id", "turn", speaker, xxhash64(sanitize_text()).alias("digest"), content
    )
    ordering = Ordering(
        by=("conv_id",), order=("turn", "speaker", "digest"), copies=True
    )
    indexed_df = with_running_columns(
        cleaned_df, ordering, number=row_index(), chars=running_sum(length("content"))
    )
    chunk_id = expr(
        f"number div {max_messages} + (chars - length(content)) div {max_chars}"
    )
    chunks_df = indexed_df.groupBy("conv_id", chunk_id).agg(
        F.min("number").alias("first_message"),
        sort_array(collect_list(struct("number", "speaker", "content"))).alias(
            "dialogue"
        ),
    )
    return (
        chunks_df.withColumn(
            "perspective",
            explode(array_remove(array_distinct("dialogue.speaker"), SYSTEM)),
        )
        .select(
            "conv_id",
            "first_message",
            "perspective",
            transform("dialogue", _build_message).alias("messages"),
        )
        .withColumns(
            {
                "text": array_join(transform("messages", _render_message), ""),
                "loss_spans": _loss_spans(),
            }
        )
    )


def with_token_masks(examples: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to the output of :func:`rotate_perspectives`.

    The text is split at loss span boundaries before tokenization, so no token crosses a boundary.
    """
    encoder = broadcast_with_code(
        examples.sparkSession, TokenIdEncoder(read_tokenizer_json(tokenizer_file))
    )

    def encode(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        splits = [
            [0, *(pos for span in row_spans for pos in span.values()), None]
            for row_spans in spans.to_pylist()
        ]
        segments = [
            text[start:end]
            for text, row in zip(texts.to_pylist(), splits)
            for start, end in pairwise(row)
        ]
        ids = encoder.value.code(Texts(pa.array(segments)))
        segment_counts = np.array([len(row) - 1 for row in splits])
        mask = np.repeat(
            ragged.concat_ranges(0, segment_counts) % 2 == 1,
            np.diff(ids.bounds) // ID_BYTES,
        )
        bounds = (
            ids.bounds[ragged.bounds_from_lengths(segment_counts)] // ID_BYTES
        ).astype(np.int32)
        columns = [
            pa.ListArray.from_arrays(bounds, values)
            for values in (ids.data.view(np.int32), mask)
        ]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def tokenize(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode(texts[batch_slice], spans[batch_slice])
                for batch_slice in iter_slices(texts)
            ]
        )

    tokens = tokenize("text", "loss_spans")
    return examples.withColumns(
        {name: tokens[name] for name in ("input_ids", "loss_mask")}
    )


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    name = when(role == "user", regexp_replace(turn["speaker"], r"[\s<|>]", "_"))
    return struct(
        role.alias("role"),
        name.alias("name"),
        turn["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _render_header(message: Column) -> Column:
    return concat(
        lit(MESSAGE_START),
        concat_ws(" name=", message["role"], message["name"]),
        lit("\n"),
    )


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message["content"], lit(f"{MESSAGE_END}\n"))


def _loss_spans() -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["done"] + length(_render_header(message))
        end = start + length(message["content"]) + len(MESSAGE_END)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["train"], appended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("done"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).alias("done"),
        array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    return aggregate("messages", initial_acc, accumulate_spans)["spans"]
