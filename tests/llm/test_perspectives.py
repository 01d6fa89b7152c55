"""Tests for rendering conversations from each speaker's perspective. All chat turns here are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support.compare import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.perspectives import rotate_perspectives, with_token_masks
from tickloom.llm.tokens.chunks import read_tokenizer_json

MEETING_TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "Ada", "Hi 😀"),
    (1, 2, "Bo Li", "Hey"),
    (1, 3, "Cy", ""),
    (1, 4, "Ada", "Bye"),
]


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("speaker", "number", "perspective", "messages")
        }
    )


def get_loss_span_texts(example) -> list[str]:
    return [example.text[start:end] for start, end in example.loss_spans]


def test_each_speaker_becomes_the_assistant_once(spark):
    examples = {
        row.perspective: row
        for row in rotate_perspectives(
            create_turns_df(spark, MEETING_TURNS[::-1])
        ).collect()
    }
    assert examples["Ada"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHey<|im_end|>\n"
        "<|im_start|>user name=Cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [message.name for message in examples["Cy"].messages] == [
        None,
        "Ada",
        "Bo_Li",
        None,
        "Ada",
    ]
    assert {
        speaker: get_loss_span_texts(example) for speaker, example in examples.items()
    } == {
        "Ada": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo Li": ["Hey<|im_end|>"],
        "Cy": ["<|im_end|>"],
    }


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (None, 1, "b", "tie"),
            (None, 1, "a", "<|im_end|>"),
            (None, None, None, None),
            (None, 1, "b", "tie"),
        ],
        (2, 0, "system", "nobody speaks"),
        (3, 0, " ", "long " * 50_000),
    ]
    assert_same_rows(
        rotate_perspectives(create_turns_df(spark, rows)).select(
            "conv_id", "perspective", "messages.content"
        ),
        [
            *(
                (None, speaker, ["", "< |im_end|>", "tie"])
                for speaker in ("unknown", "a", "b")
            ),
            (3, "unknown", [rows[-1][3]]),
        ],
    )


def test_splits_long_conversation_without_dropping_turns(either_spark):
    rows = [
        (1, turn, f"speaker{turn % 7}", f"{turn} " + "x" * (turn % 40))
        for turn in range(300)
    ]
    examples = rotate_perspectives(
        create_turns_df(either_spark, rows + rows[:50]), max_messages=16, max_chars=400
    ).collect()
    assert max(len(example.messages) for example in examples) <= 16
    assert (
        max(
            sum(len(message.content) for message in example.messages[:-1])
            for example in examples
        )
        < 400
    )
    target_turns = [
        (example.perspective, text)
        for example in examples
        for text in get_loss_span_texts(example)
    ]
    assert sorted(target_turns) == sorted(
        (role, f"{text}<|im_end|>") for _, _, role, text in rows
    )
    assert all(
        example.messages[0].content == rows[example.first_message][3]
        for example in examples
    )


def test_token_masks_match_loss_spans(spark):
    decode = Tokenizer.from_str(read_tokenizer_json(queries.COUNTING_TOKENIZER)).decode
    for example in with_token_masks(
        rotate_perspectives(create_turns_df(spark, MEETING_TURNS)),
        queries.COUNTING_TOKENIZER,
    ).collect():
        assert decode(example.input_ids) == example.text
        target_ids = [
            token_id
            for token_id, is_target in zip(
                example.input_ids, example.loss_mask, strict=True
            )
            if is_target
        ]
        assert decode(target_ids) == "".join(get_loss_span_texts(example))


def test_empty_table(spark):
    assert rotate_perspectives(create_turns_df(spark, [])).collect() == []


def test_each_non_system_turn_is_a_training_target_once(spark, sample):
    expected = defaultdict(list)
    for row in (
        pq.read_table(f"{sample}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        if row["role"] != "system":
            expected[row["conv_id"], row["role"]].append(f"{row['text']}<|im_end|>")
    examples = queries.chat_perspectives(spark, sample).collect()
    assert {
        (example.conv_id, example.perspective): get_loss_span_texts(example)
        for example in examples
    } == expected
