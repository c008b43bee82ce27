"""Test chat training examples against expected literals and by round-tripping. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from airloom.llm import chat
from airloom.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

CONVERSATION_SCHEMA = SCHEMAS["conversations"]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(text[1:] for text in chat.CONTROL_STRINGS),
        *"<<[[\\\\\\$\n😀a",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(count)]


def test_builds_one_example_per_reply_with_all_previous_turns(spark):
    messages = [
        ("user", "é?"),
        ("assistant", "a<b</s>"),
        ("user", "And?"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    turns_df = make_df(
        spark,
        CONVERSATION_SCHEMA,
        [(1, index, *turn) for index, turn in enumerate(messages)][::-1],
    )
    first_text = r"<|im_start|>user<|im_sep|>é?<|im_end|><|im_start|>assistant<|im_sep|>a<b<\/s><|im_end|>"
    second_text = (
        first_text
        + "<|im_start|>user<|im_sep|>And?<|im_end|><|im_start|>assistant<|im_sep|>No<|im_end|>"
    )
    examples = sorted(chat.build_prefix_examples(turns_df).collect())
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in examples
    ] == [
        (2, first_text, r"a<b<\/s>", False),
        (4, second_text, "No", False),
    ]


def test_escaping_removes_all_control_strings_and_is_reversible(spark):
    texts_df = make_df(
        spark, "text string", [(text,) for text in generate_adversarial_texts(2000)]
    )
    escaped_df = texts_df.withColumn("escaped", chat.escape(col("text")))
    for text, escaped, restored in escaped_df.withColumn(
        "restored", chat.unescape(col("escaped"))
    ).collect():
        assert restored == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )


def test_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(2)
    roles = [
        "assistant",
        "assistant",
        "user",
        "system",
        "Assistant",
        "assistant<|im_sep|>",
        "a\nb",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_adversarial_texts(400)]
    rows = [
        (
            rng.choice([0, 0, None, n]),
            rng.choice([None, n // 2]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate(texts)
    ]
    rows += [*rows[:20], (-1, 0, "assistant", generate_text(1, 200_000))]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        expected.append((conv_id, len(turns), digests[0], len(replies), digests[1]))
    turns_df = with_conflicting_columns(
        make_df(spark, CONVERSATION_SCHEMA, rows), "turns", "targets", "n_turns"
    )
    digests = chat.conversation_digests(
        chat.build_prefix_examples(turns_df, keep_unanswered=True)
    )
    assert_same_rows(digests.drop("formatted_chars"), expected)
    assert chat.conversation_digests(
        chat.build_prefix_examples(make_df(spark, CONVERSATION_SCHEMA, []))
    ).isEmpty()
