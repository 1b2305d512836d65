from __future__ import annotations

import random

from pyspark.sql import functions as F

from dunlake.llm.chat import (
    CONTROL_STRINGS,
    PART_FIELDS,
    escape,
    format_conversations,
    parse_turns,
    extract_span_texts,
    text_parts,
)
from tests.llm.support import assert_no_python_or_cross_join, table

# All conversations in this module are synthetic.
PLAIN_CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_CHAT_SCHEMA = f"conv_id long, turn long, role string, parts array<struct<{', '.join(map(': '.join, PART_FIELDS.items()))}>>"


def format_and_parse(spark, rows, **options):
    result_df = format_conversations(
        table(spark, rows, PLAIN_CHAT_SCHEMA).withColumn(
            "parts", text_parts(F.col("text"))
        ),
        **options,
    )
    text = F.col("text")
    return result_df.withColumns(
        {
            "turns": parse_turns(text),
            "learned": extract_span_texts(text, F.col("loss_spans")),
        }
    )


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Qué hay?"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"text": "Un lago."},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"type": "3d"},
    ]
    result_df = format_conversations(
        table(
            spark,
            [(1, 1, "assistant", answer), (1, 0, "user", question)],
            TYPED_CHAT_SCHEMA,
        )
    )
    (row,) = result_df.collect()

    assert row.text == (
        "<|user|>\nQué hay?\n<|image_1|>\n<|audio_2|></s>\n"
        "<|assistant|>\nUn lago.\n<|document_3|>\n<|image_4|>\n<|unknown_5|></s>\n"
    )
    expected = [("a.png", 1024), ("b.wav", 75), ("c.pdf", 1536), (None, 256), (None, 1)]
    assert [(part.uri, part.n_tokens) for part in row.attachments] == expected
    assert (row.n_turns, row.attachment_tokens) == (2, 2892)
    text_bytes = row.text.encode()
    assert all(
        text_bytes[part.start :].startswith(f"<|{part.type}_{part.number}|>".encode())
        for part in row.attachments
    )
    assert [text_bytes[start : start + length] for start, length in row.loss_spans] == [
        b"Un lago."
    ]
    assert_no_python_or_cross_join(result_df)


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_STRINGS,
        *"<>|[]/\\\n s$é😀",
        "INST",
        "<\\/s>",
        "|>\n",
        "</s>\n",
        "<|assistant|>\n",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (conv_id, turn, rng.choice(["assistant", generate_text()]), generate_text())
        for conv_id in range(300)
        for turn in range(4)
    ]
    rows.append((300, 0, "assistant", "long </s> text " * 100_000))
    for row in format_and_parse(spark, rows).collect():
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.learned == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert row.text.count("</s>") == row.n_turns == len(expected_turns)
        assert "[INST]" not in row.text


def test_ordinary_text_is_not_escaped(spark):
    text = "if a < b[0] | c > d: print('\\n')"
    assert spark.range(1).select(escape(F.lit(text))).first()[0] == text


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    (row,) = format_and_parse(
        spark, [*rows, (None, 1, None, None)], turns_per_row=None
    ).collect()
    assert list(map(tuple, row.turns)) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]

    missing_parts_df = table(
        spark,
        [(1, 0, "user", None), (1, 1, "user", []), (1, 2, "user", [None])],
        TYPED_CHAT_SCHEMA,
    )
    assert format_conversations(missing_parts_df).first().text == "<|user|>\n</s>\n" * 3
    assert format_and_parse(spark, []).collect() == []


def test_splits_long_conversation_into_segments(spark):
    segments = (
        format_and_parse(spark, [(1, turn, "user", str(turn)) for turn in range(2500)])
        .orderBy("segment")
        .collect()
    )
    assert [row.n_turns for row in segments] == [1024, 1024, 452]
    assert [turn.text for row in segments for turn in row.turns] == list(
        map(str, range(2500))
    )
