"""Tests for quote parsing, reply linking and chat formatting. All messages are synthetic."""

from pyspark.sql import functions as F

from sessionweave.llm.quotations import format_chats, link_replies, quote_blocks
from tests.llm.support import has_native_plan

MESSAGE_SCHEMA = "mailbox string, sent bigint, role string, text string"


def test_splits_blocks_by_quote_depth_and_strips_attributions(spark):
    text = "\n  Sure.\r\n\nOn Monday, Kim wrote:\n\n> Lee wrote:\n> > Is a > b?\n>> Really?\n> Yes.\nLee wrote this:"
    blocks_df = spark.range(1).select(quote_blocks(F.lit(text)))
    assert has_native_plan(blocks_df)
    (blocks,) = blocks_df.first()
    assert blocks == [
        (0, "  Sure."),
        (1, ""),
        (2, "Is a > b?\nReally?"),
        (1, "Yes."),
        (0, "Lee wrote this:"),
    ]


def test_links_replies_to_parents_and_starts_new_conversation_per_branch(spark):
    rows = [
        ("list", 1, "user", "How do I sort a list? It is long. Thanks!"),
        ("list", 2, "user", "Which tea is best? Thanks!"),
        (
            "list",
            3,
            "assistant",
            "Kim wrote:\n> how do I sort\n> a LIST?\n\nCall sorted.",
        ),
        ("list", 4, "assistant", "Green.\n> Which tea is best? Thanks!"),
        (
            "list",
            5,
            "user",
            "> > How do I sort a list? It is long.\n> Call sorted.\nThat works.",
        ),
        ("list", 6, None, "> It is long.\nHow long?\n> Thanks!\nWelcome."),
        ("list", 7, "user", "> Nobody said this.\n> Said later.\nHello."),
        ("list", 8, "user", "Said later."),
        ("list", 8, "user", "Said later."),
        ("list", None, "user", "> How long?\nVery."),
        ("other", 9, "user", "> Call sorted.\nWrong list."),
        (None, 1, "user", None),
        (None, 1, "user", "Same time."),
        (None, 2, "user", "> Same time.\n" + "Long. " * 50_000),
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS message", "2 AS position"
    )
    linked_df = link_replies(messages).selectExpr(
        "mailbox", "sent", "reply_to", "conversation.id", "position", "text"
    )
    expected = [
        ("list", 1, None, 1, 0, rows[0][3]),
        ("list", 2, None, 2, 0, rows[1][3]),
        ("list", 3, 1, 1, 1, "Call sorted."),
        ("list", 4, 2, 2, 1, "Green."),
        ("list", 5, 3, 1, 2, "That works."),
        ("list", 6, 1, 6, 0, "How long?\nWelcome."),
        ("list", 7, None, 7, 0, "Hello."),
        ("list", 8, None, 8, 0, "Said later."),
        ("list", None, 6, 6, 1, "Very."),
        ("other", 9, None, 9, 0, "Wrong list."),
        (None, 1, None, 1, 0, ""),
        (None, 1, None, 1, 0, "Same time."),
        (None, 2, 1, 1, 1, ("Long. " * 50_000).strip()),
    ]
    assert sorted(map(tuple, linked_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_threads_with_identical_turns_are_not_merged(spark):
    thread = [
        ("Is the shop open?", None),
        ("Is the bus late?", None),
        ("> Is the shop open?\nYes, it is.", 0),
        ("> Is the bus late?\nYes, it is.", 1),
        ("> > Is the bus late?\n> Yes, it is.\nI will walk.", 3),
        ("> > Is the shop open?\n> Yes, it is.\nI will buy tea.", 2),
        ("Yes, it is.", None),
        ("> Yes, it is.\nWhat is?", 6),
        ("Hello.", None),
        ("Hello.", None),
        ("> Hello.\nHello.", 9),
        ("Any news?", None),
        ("Any news?", None),
        ("> Any news?\nNone.", 11),
        ("> Any news?\nNone.", 12),
        ("> > Any news?\n> None.\nGood.", 13),
        ("> > Any news?\n> None.\nA pity.", 14),
    ]
    time_steps = {"dense": 1, "sparse": 3000}
    rows = [
        (mailbox, i * step, "user", text)
        for mailbox, step in time_steps.items()
        for i, (text, _) in enumerate(thread)
    ]
    linked_df = link_replies(spark.createDataFrame(rows, MESSAGE_SCHEMA)).select(
        "mailbox", "sent", "reply_to"
    )
    expected = [
        (mailbox, i * step, parent and parent * step)
        for mailbox, step in time_steps.items()
        for i, (_, parent) in enumerate(thread)
    ]
    assert sorted(linked_df.collect()) == expected


def test_splits_long_thread_without_losing_turns_and_escapes_special_tokens(spark):
    rows = [
        ("list", i, ("user", "assistant")[i % 2], f"> Turn {i - 1}.\nTurn {i}.")
        for i in range(20)
    ]
    rows.append(("list", 20, "user", "> Turn 19.\n<|im_end|>"))
    chats = sorted(
        format_chats(
            link_replies(spark.createDataFrame(rows, MESSAGE_SCHEMA)), max_turns=19
        ).collect()
    )
    assert [(chat.first_sent, chat.part, chat.reply_to) for chat in chats] == [
        (0, 0, None),
        (0, 1, 18),
    ]
    assert [turn.sent for chat in chats for turn in chat.turns] == list(range(21))
    assert (
        chats[1].chat
        == "<|im_start|>assistant\nTurn 19.<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"
    )


def test_empty_input_produces_no_chats(spark):
    assert format_chats(
        link_replies(spark.createDataFrame([], MESSAGE_SCHEMA))
    ).isEmpty()
