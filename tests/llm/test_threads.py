"""Tests for message threading. All messages are synthetic."""

from __future__ import annotations

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import rows, table
from tillbook.llm.threads import thread_messages

MESSAGES_SCHEMA = (
    "message_id long, sent_at long, role string, text string, list string, level string"
)


def test_handles_nested_rewrapped_and_interleaved_quotes(spark, native_only):
    question = "Why is the till slow? It worked on Monday."
    interleaved = (
        "> Why is the till slow?\nMine too.\n> It worked on Monday.\nNot mine, 1 > 0."
    )
    messages = [
        (50, 1, "user", question),
        (
            40,
            2,
            "assistant",
            "Bo wrote:\r\n\r\n> WHY is the\r\n> till slow?\r\nThe disk is full.",
        ),
        (
            30,
            3,
            "user",
            f"Thanks!\n\nAl wrote:\n> The disk is full.\n> Bo wrote:\n> > {question}",
        ),
        (20, 4, "user", interleaved),
        (10, 5, "user", f"> A message that was lost.\n>> {question}\nStill open?"),
        (60, 6, "user", "> Nobody here said this long thing. Thanks!\nShe wrote:"),
    ]
    threads_df = native_only(thread_messages(table(spark, MESSAGES_SCHEMA, messages)))
    assert rows(
        threads_df.orderBy("conversation_id", "position").drop("role", "formatted")
    ) == [
        (50, 1, 50, None, 0, question),
        (50, 2, 40, 50, 1, "The disk is full."),
        (50, 3, 30, 40, 2, "Thanks!"),
        (50, 4, 20, 50, 1, "Mine too.\nNot mine, 1 > 0."),
        (50, 5, 10, 50, 1, "Still open?"),
        (60, 1, 60, None, 0, "She wrote:"),
    ]
    assert rows(threads_df.filter("message_id = 30"), "formatted") == [
        ("<|user|>\nThanks!<|end|>\n",)
    ]


def test_handles_long_chains_high_fan_out_and_common_openings(spark, large_corpus):
    chain = [(n, n, "user", f"> Step {n - 1}.\nStep {n}.") for n in range(20)]
    root_replies = [(100 + n, 100, "user", f"> Step 0.\nFan {n}.") for n in range(50)]
    greetings = [
        (n, n, "user", "> Hello.\nHi." if n % 2 else "Hello.") for n in range(200, 260)
    ]
    threads_df = thread_messages(
        table(spark, MESSAGES_SCHEMA, [*chain, *root_replies, *greetings])
    )
    assert sorted(
        rows(threads_df, "message_id", "conversation_id", "depth", "position")
    ) == [
        *((n, 0, n, n + 1) for n in range(20)),
        *((100 + n, 0, 1, 21 + n) for n in range(50)),
        *((200 + n, 200 + n - n % 2, n % 2, 1 + n % 2) for n in range(60)),
    ]


def test_parent_is_the_message_with_largest_quote_overlap(spark, native_only):
    signature = "Kind regards from the help desk of the main store."
    messages = [
        (1, None, "user", f"Restart it. {signature}"),
        (2, 2, "user", f"We close early. {signature}"),
        (3, 3, "user", f"> Restart it. {signature}\nThat helped."),
        (4, 4, "user", "Red tea. Old jam. New oil."),
        (5, 5, "user", "Red tea."),
        (6, 6, "user", "Old jam."),
        (7, 7, "user", "New oil."),
        (8, 8, "user", "> Red tea. Old jam. New oil.\nOrdered."),
        (9, 9, "user", "Red tea. Old jam. New oil."),
        (10, 10, "user", f"> {signature}\nLikewise."),
    ]
    replies_df = native_only(
        thread_messages(table(spark, MESSAGES_SCHEMA, messages))
    ).dropna()
    assert sorted(rows(replies_df, "message_id", "parent_id")) == [
        (3, 1),
        (8, 4),
        (10, 2),
    ]


def test_handles_edge_case_rows_scopes_and_empty_input(spark):
    long_text = generate_text(1, 50_000)
    messages = [
        *((n, None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, None, None, "> Two.\nOne.", "a")] * 2,
        (21, None, None, "> One.\nTwo.", "a"),
        (22, 1, None, "> One.", "b"),
        (23, 1, None, "Mine.\n> Mine."),
        (24, 1, None, long_text),
        (25, 1, None, f">{long_text}"),
        (None, 2, None, "> One."),
    ]
    threads_df = thread_messages(table(spark, MESSAGES_SCHEMA, messages), scope="list")
    replies_df = threads_df.dropna(subset="parent_id")
    assert sorted(rows(replies_df, "message_id", "parent_id", "formatted")) == [
        (21, 20, "<|unknown|>\nTwo.<|end|>\n"),
        (25, 24, "<|unknown|>\n<|end|>\n"),
    ]
    assert threads_df.count() == len(EDGE_CASE_TEXTS) + 6
    assert thread_messages(table(spark, MESSAGES_SCHEMA, [])).count() == 0
