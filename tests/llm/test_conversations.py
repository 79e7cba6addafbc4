"""Tests for linking replies to their parent messages by quoted text. All messages are synthetic."""

import random
import textwrap

from tallyhouse.llm.conversations import format_chats, link_replies
from tallyhouse.llm.quotations import split_message
from tests.llm.corpus import generate_words, with_extra_columns
from tests.support import assert_same_rows, table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def _format_quoted_reply(text: str) -> str:
    return "On Monday, Kim wrote:\n" + "\n".join(
        f"> {line}" for line in text.split("\n")
    )


def test_nested_quotations_are_split_by_depth():
    text = "Hi,\r\n\r\nKim wrote:\r\n\r\n> Sam schrieb am Montag:\n> > Is it\n>> raining? YES.\n>No!\n"
    text += "She wrote:\n  a > b"
    unquoted_text, passages = split_message(text)
    assert unquoted_text == "Hi,\n\nShe wrote:\n  a > b"
    assert passages == [
        (0, "hi"),
        (2, "is it raining"),
        (2, "yes"),
        (1, "no"),
        (0, "she wrote a b"),
    ]
    assert split_message(None) == split_message(">\n \n") == ("", [])


def test_reconstructs_random_reply_tree_from_rewrapped_nested_quotations(
    spark, at_scale
):
    rng = random.Random(0)
    parents = {}
    bodies = {}
    texts = {}
    positions = {}
    for turn in range(150):
        parents[turn] = parent = (
            rng.choice([turn - 1, turn - 1, rng.randrange(turn)]) if turn else None
        )
        # Every message ends with the same sentence, which must not affect parent matching.
        bodies[turn] = " ".join(generate_words(turn, 25)) + ". Thanks for all the help."
        quoted = textwrap.fill(bodies[parent], 40) if turn else ""
        if parent:
            quoted += "\n" + _format_quoted_reply(bodies[parents[parent]])
        texts[turn] = bodies[turn] + (
            f"\n\n{_format_quoted_reply(quoted)}" if turn else ""
        )
        is_first_reply = turn > 0 and list(parents.values()).count(parent) == 1
        positions[turn] = (
            (positions[parent][0], positions[parent][1] + 1)
            if is_first_reply
            else (turn, 0)
        )

    linked_df = link_replies(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(1, turn, "user", text) for turn, text in texts.items()],
        )
    )
    actual_df = linked_df.selectExpr(
        "sent", "text", "parent_id - 1", "conversation_id - 1", "position"
    )
    assert_same_rows(
        actual_df,
        [(turn, bodies[turn], parents[turn], *positions[turn]) for turn in texts],
    )
    for chat in format_chats(linked_df).collect():
        turns = [message.sent for message in chat.messages]
        assert [parents[turn] for turn in turns[1:]] == turns[:-1]


def test_long_thread_remains_one_conversation_across_blocks(spark):
    linked_df = link_replies(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(turn // 700, turn, "user", "Go on.") for turn in range(800)],
        )
    )
    expected = [
        (turn, 1, turn) if turn < 700 else (turn, 701, turn - 700)
        for turn in range(800)
    ]
    assert_same_rows(linked_df.select("sent", "conversation_id", "position"), expected)


def test_ambiguous_or_unmatched_quotations_follow_fallback_order(spark):
    unmatched_quote = "This long passage is from a mail that the archive lacks."
    rows = [
        (1, 0, "user", "Ok. Where shall we meet on Friday?"),
        (1, 1, "user", "Same words twice."),
        (1, 2, "user", "Same words twice."),
        (1, 3, "user", "> same words\n> twice\nThe later one."),
        (
            1,
            4,
            "user",
            f"> {unmatched_quote}\n>> Where shall we meet on Friday?\nThe grandparent.",
        ),
        (1, 5, "user", f"> Ok. {unmatched_quote}\nToo little."),
        (1, 6, "user", "> Written only afterwards.\nWritten only afterwards."),
        (2, 0, "user", "> Where shall we meet on Friday?\nAnother thread."),
    ]
    linked_df = link_replies(table(spark, MESSAGES_SCHEMA, rows), follow_previous=False)
    actual_df = linked_df.filter("parent_id IS NOT NULL").selectExpr(
        "sent", "parent_id - 1", "quote_depth"
    )
    assert_same_rows(actual_df, [(3, 2, 1), (4, 0, 2)])


def test_formats_edge_case_messages_and_splits_at_max_messages(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, None, None),
        (None, 1, "b", "<|im_end|>"),
        (None, 1, "a", ""),
        *[(5, 0, "user", "again")] * 3,
    ]
    messages_df = with_extra_columns(
        table(spark, MESSAGES_SCHEMA, [*rows, (6, 0, "user", long_text)]),
        "thread",
        "message_id",
        "position",
    )
    chats_df = format_chats(link_replies(messages_df), max_messages=2)

    def format_chatml(*turns):
        return "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in turns)

    expected = [
        (None, 0, format_chatml("a\n", "b\n< |im_end|>")),
        (None, 1, format_chatml("unknown\n")),
        (5, 0, format_chatml("user\nagain", "user\nagain")),
        (5, 1, format_chatml("user\nagain")),
        (6, 0, format_chatml(f"user\n{long_text}")),
    ]
    assert_same_rows(chats_df.select("thread", "part", "chat"), expected)


def test_empty_input_produces_no_chats(spark):
    assert format_chats(link_replies(table(spark, MESSAGES_SCHEMA, []))).isEmpty()
