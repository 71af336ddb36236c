"""Chat formatting: one training example per assistant reply.

Each example holds the conversation up to and including one reply, and only that reply
is trainable. Turns are written as ``### role: text </turn>`` and a line break. Inside
roles and texts a backslash goes before every backslash, before a ``#`` that follows a
``#``, and before the ``/`` of ``</turn>``, so no text can open or close a turn and
dropping those backslashes gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "### ", ": ", " </turn>\n"
_CONTROL = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def escape(text: Column, control: str = _CONTROL) -> Column:
    return F.regexp_replace(text, control, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_replies(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """Expand conversations into examples ``(conversation, example, text, loss_start, loss_chars)``.

    ``example`` is the number of turns in it. ``loss_start`` (from 0) and ``loss_chars`` mark the
    trainable reply inside ``text``, in characters. Turns after the last reply, or a conversation
    without one, give one more example with nothing trainable, so every turn is written somewhere.
    Turns with equal numbers are ordered by role, then text; repeated rows stay; null counts as
    empty; rows without a conversation id form one conversation. Other columns are not used.
    """
    row = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    conversations = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = conversations.select(
        conversation,
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(OPEN), escape(t.role, _CONTROL + "|(?<=:) "), F.lit(ROLE_END)).alias("head"),
                escape(t.text).alias("body"),
                (t.role == trained_role).alias("trained"),
            ),
        ).alias("turns"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: F.element_at("turns", k).trained | (k == F.size("turns")),
    )
    examples = written.select(conversation, "turns", F.explode(ends).alias("example"))
    last = F.element_at("turns", F.col("example"))
    whole = F.array_join(
        F.transform(F.slice("turns", 1, F.col("example")), lambda t: F.concat(t.head, t.body, F.lit(CLOSE))), ""
    )
    return examples.select(
        conversation,
        "example",
        whole.alias("text"),
        F.when(last.trained, F.length(last.body)).otherwise(0).alias("loss_chars"),
    ).select(
        conversation,
        "example",
        "text",
        (F.length("text") - len(CLOSE) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of ``(role, text)``."""
    parts = F.split(text, CLOSE)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(len(OPEN) + 1), F.instr(p, ROLE_END) - len(OPEN) - 1)).alias("role"),
            unescape(F.substring(p, F.instr(p, ROLE_END) + len(ROLE_END), F.length(p))).alias("text"),
        ),
    )


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The reply under an example's loss mask, as the conversation had it."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the examples back, and digest what each conversation holds.

    All turns come from a conversation's longest example, the trained text from every example.
    """
    examples = format_replies(turns)
    replies = F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r.reply), ""
    )
    read = (
        examples.withColumn("reply", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")))
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("longest"),
            replies.alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumn("turns", read_turns(F.col("longest")))
    )
    lines = F.array_join(
        F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("replies").cast("bigint").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
