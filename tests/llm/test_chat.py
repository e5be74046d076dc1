"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import random

from pyspark.sql.functions import asc_nulls_last, col, lit

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tickloom.llm.chat import (
    PARTS_TYPE,
    format_conversations,
    extract_trained_texts,
    parse_turns,
)
from tickloom.llm.tables import CORPUS_SCHEMAS

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]


def parse_formatted_conversations(formatted_df):
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = formatted_df.withColumns(
        {"turns": parse_turns(text), "loss": extract_trained_texts(text, spans)}
    )
    rows = collect_dicts(parsed_df.orderBy("conv_id", asc_nulls_last("segment")))
    return [
        row | {"turns": [tuple(turn.values()) for turn in row["turns"]]} for row in rows
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "<image:1>",
        "\n",
        "$1",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(5)]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    assert not corpus.uses_python_workers(formatted_df)
    for row, turns in zip(
        parse_formatted_conversations(formatted_df), conversations, strict=True
    ):
        assert row["turns"] == turns
        assert row["loss"] == [text for role, text in turns if role == "assistant"]
        assert (
            row["formatted"].count("<turn>") == 5 and "<image:" not in row["formatted"]
        )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"kind": "text", "text": "Compare, a < b"},
        {"kind": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "purr.wav", "seconds": 1.2},
    ]
    assistant_parts = [
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        None,
        {"kind": "?", "text": "Ok"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns_df = create_df(
        spark, rows, f"conv_id long, turn long, role string, content {PARTS_TYPE}"
    )
    (row,) = parse_formatted_conversations(
        format_conversations(turns_df, col("content"))
    )
    assert row["formatted"] == (
        "<turn><role>user</role>Compare, a < b\n<image:1>\n<audio:2></turn>\n"
        "<turn><role>assistant</role><document:3>\n\nOk</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    attachments = [
        (a["uri"], a["tokens"], row["formatted"][a["start"] : a["end"]])
        for a in row["attachments"]
    ]
    assert attachments == [
        ("cat.png", 3, "<image:1>"),
        ("purr.wav", 50, "<audio:2>"),
        ("cats.pdf", 512, "<document:3>"),
    ]
    assert (row["loss"], row["n_tokens"]) == (["", "Ok"], 3 * 4 + 5 + 3 + 50 + 512 + 1)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é<turn>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    conflicting_columns = ("segment", "parts", "turns", "pieces", "shown", "formatted")
    turns_df = create_df(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(0) for name in conflicting_columns}
    )
    null_id_row, regular_row, null_turn_row = parse_formatted_conversations(
        format_conversations(turns_df)
    )
    assert (null_id_row["conv_id"], null_id_row["loss"]) == (None, [long_text])
    assert regular_row["turns"] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
    ]
    assert (null_turn_row["segment"], null_turn_row["turns"]) == (
        None,
        [("user", "last")],
    )
    assert parse_formatted_conversations(format_conversations(turns_df.limit(0))) == []


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(2_500)]
    segments = parse_formatted_conversations(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert [row["n_turns"] for row in segments] == [1_024, 1_024, 452]
    assert [text for row in segments for text in row["loss"]] == [
        row[3] for row in rows
    ]
