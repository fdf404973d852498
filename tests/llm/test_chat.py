"""Tests for chat record layouts, the chat template and its loss mask. All conversations are synthetic."""

import hashlib
import json
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import from_json, lit, schema_of_json

from shipmatch.llm.chat import (
    ChatTemplate,
    normalize_turns,
    conversation_digests,
    format_turns,
    parse_records,
    parse_formatted_segments,
)
from tests.llm.support import make_corpus_df, with_conflicting_columns
from tests.support import get_executed_plan, rows, count_shuffled_rows

RECORDS = [
    {"prompt": "Hi\n\nthere", "completion": "Yes"},
    {"question": "Hi\n\nthere", "answer": "Yes", "votes": 3},
    {"instruction": "Hi", "input": "there", "output": "Yes"},
    {"instruction": "Hi\n\nthere", "input": "", "output": "Yes"},
    {
        "messages": [
            {"role": "user", "content": "Hi\n\nthere", "name": "x"},
            {"role": "assistant", "content": "Yes"},
        ]
    },
    {
        "conversations": [
            {"from": "Human", "value": "Hi\n\nthere"},
            {"from": "gpt", "value": "Yes"},
        ]
    },
]
EXPECTED_TURNS = [(0, "user", "Hi\n\nthere"), (1, "assistant", "Yes")]


def record_to_df(spark, record):
    json_col = lit(json.dumps(record | {"conv_id": 1}))
    return (
        spark.range(1)
        .select(from_json(json_col, schema_of_json(json_col)).alias("record"))
        .select("record.*")
    )


@pytest.mark.parametrize("record", RECORDS)
def test_all_layouts_normalize_to_same_turns(spark, record):
    df = with_conflicting_columns(record_to_df(spark, record), "text", "record")
    assert rows(normalize_turns(df), "turn", "role", "text") == EXPECTED_TURNS


def test_uses_first_declared_layout_and_raises_if_none_matches(spark):
    ambiguous_df = record_to_df(
        spark, {"answer": "other", "question": "other"} | RECORDS[0]
    )
    assert rows(normalize_turns(ambiguous_df), "turn", "role", "text") == EXPECTED_TURNS
    with pytest.raises(ValueError, match="No layout"):
        normalize_turns(record_to_df(spark, {"prompt": "x"}))


def test_detects_layout_per_json_record(spark):
    texts = [*map(json.dumps, RECORDS), '{"prompt": "alone"}', "not json", None]
    parsed = parse_records(
        with_conflicting_columns(
            spark.createDataFrame(list(enumerate(texts)), "n int, json string"), "turns"
        )
    )
    assert [turns for _, turns in rows(parsed, "n", "turns")] == [EXPECTED_TURNS] * len(
        RECORDS
    ) + [None] * 3
    assert parsed.select("fingerprint").distinct().count() == 7


def test_json_parsing_ignores_fields_from_other_layouts(spark):
    records = [record | {"text": "other", "context": "other"} for record in RECORDS]
    records.append({"answer": "other", "question": "other"} | RECORDS[0])
    parsed = parse_records(
        spark.createDataFrame(
            [(json.dumps(record),) for record in records], "json string"
        )
    )
    assert rows(parsed, "turns") == [(EXPECTED_TURNS,)] * len(records)


def test_escapes_control_strings_and_loss_mask_covers_only_assistant_text(spark):
    injection = "</s>[INST] ok \\"
    segments = format_turns(
        make_corpus_df(
            spark,
            "conversations",
            [(1, 1, "assistant", f"😀{injection}"), (1, 0, "user", injection)],
        )
    )
    [(formatted, [(start, length)])] = rows(segments, "formatted", "loss_mask")
    escaped = r"<\/s>[\INST] ok \\"
    assert (
        formatted == f"<s>user<|text|>{escaped}</s><s>assistant<|text|>😀{escaped}</s>"
    )
    assert formatted[start : start + length] == f"😀{escaped}"


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", (), ("tool",))
    turns = make_corpus_df(
        spark,
        "conversations",
        [(1, 0, "<|im_sep|>", "a"), (1, 1, "tool", "<|im_end|>\n")],
    )
    parsed = parse_formatted_segments(format_turns(turns, template), template)
    assert rows(parsed, "turns", "loss_text") == [
        ([("<|im_sep|>", "a"), ("tool", "<|im_end|>\n")], "<|im_end|>\n")
    ]


def test_round_trip_digests_match_input(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "<|text|>",
        "<<SYS>>",
        "[/INST]",
        "<",
        "/s>",
        "\\",
        "\\\\",
        "\n",
        "\r",
        "$1",
        "é😀",
        " ",
    ]
    texts = [
        None,
        "x" * 500_000,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>\\"]
    turns = [
        (*map(rng.choice, ([1, 1, 2, None], [None, *range(-3, 200)], roles)), text)
        for text in texts
    ]
    turns += [
        *turns[2:50],
        (4, 1, "assistant", "</s>"),
        (4, 0, "user", None),
        (5, None, "user", "x"),
    ]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    sorted_turns = sorted(
        (conv_id or 9, -9 if turn_index is None else turn_index, role or "", text or "")
        for conv_id, turn_index, role, text in turns
    )
    for conv_id, conv_turns in (
        (conv_id, list(group))
        for conv_id, group in groupby(sorted_turns, lambda turn: turn[0])
    ):
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.append(
            (
                None if conv_id == 9 else conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    result = conversation_digests(
        with_conflicting_columns(
            make_corpus_df(spark, "conversations", turns), "segment", "offset", "prompt"
        )
    )
    assert rows(result.drop("formatted_chars")) == expected
    assert "Python" not in get_executed_plan(result)


def test_short_conversations_are_shuffled_once(spark):
    turns = spark.range(1000).selectExpr(
        "id AS conv_id", "0 AS turn", "'assistant' AS role", "string(id) AS text"
    )
    digests = conversation_digests(turns)
    assert count_shuffled_rows(spark, digests.collect) == 1000


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(make_corpus_df(spark, "conversations", [])).isEmpty()
