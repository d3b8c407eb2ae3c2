"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pagetrail.llm.chat import ChatTemplate, build_chat_examples
from pagetrail.llm.queries import chat_digests
from pagetrail.llm.tables import SCHEMAS
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import as_rows, assert_rows, frame, get_physical_plan

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


def test_builds_one_example_per_reply_with_full_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate(
            zip(roles, ["S", "😀", "a</s>", "B", "", "C"])
        )
    ]
    first = "<|turn|>system<|text|>S</s><|turn|>user<|text|>😀</s><|turn|>assistant<|text|>a<\\/s></s>"
    second = first + "<|turn|>user<|text|>B</s><|turn|>assistant<|text|></s>"
    examples = build_chat_examples(
        create_df_with_conflicting_columns(spark, turns[::-1], CONVERSATIONS_SCHEMA)
    )
    assert_rows(
        examples,
        [
            (1, 3, False, first, first.index("a<\\"), 6),
            (1, 5, False, second, len(second) - 4, 0),
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(examples))


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|turn|>",
        "$1",
        "\n",
        "x",
    ]
    texts = frame(
        spark,
        [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)],
        "text string",
    )
    escaped = template.escape(col("text"))
    for text, escaped_text, restored in as_rows(
        texts.select("text", escaped.alias("safe"), template.unescape(escaped))
    ):
        assert restored == text and not any(
            control in escaped_text for control in template.controls
        )


def test_digests_cover_all_turns_and_each_reply_once(spark):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        2: [(0, "user", "never answered")],
        3: [
            (0, "assistant", None),
            (1, None, "x"),
            (2, "assistant", "é"),
            (2, "assistant", "é"),
            (None, "user", ""),
        ],
        4: [
            (5, "assistant", "long " * 50_000),
            (5, "user<|text|>", "tie<"),
            (9, "assistant", "<\\/s>\n"),
        ],
        None: [(0, "assistant", "no id")],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    assert_rows(
        chat_digests(
            create_df_with_conflicting_columns(spark, rows, CONVERSATIONS_SCHEMA)
        ).drop("formatted_chars", "n_examples"),
        expected,
    )


def test_long_conversation_is_split_across_partitions(spark):
    turns = frame(
        spark,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"text {turn}")
            for turn in range(200)
        ],
        CONVERSATIONS_SCHEMA,
    )
    partitioned = build_chat_examples(turns, bytes_per_task=10_000)
    assert_rows(partitioned, as_rows(build_chat_examples(turns)))
    assert partitioned.select(spark_partition_id()).distinct().count() > 4


def test_empty_input_returns_no_examples(spark):
    assert_rows(chat_digests(frame(spark, [], CONVERSATIONS_SCHEMA)), [])


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(reserved=("<<SYS>>",))
