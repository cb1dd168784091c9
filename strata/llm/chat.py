"""Chat-formatted training examples: one per assistant turn, with all earlier turns as context.

A turn is rendered as ``<|im_start|>ROLE``, a line feed, its text,
``<|im_end|>`` and a line feed.  Only the reply that ends an example is
trainable.  Control marks inside roles and texts are escaped by a backslash
after their ``<`` (and one more where backslashes already follow), so that a
text can neither open nor close a turn and reads back exactly.  A line feed in
a role is written as ``<|n|>``, which no escaped text can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Add a backslash between ``<`` and any backslashes before a ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for supervised training.

    Returns conv_id, example (from 0), text, loss_start and loss_end (code
    points, end exclusive).  Each assistant turn gives an example that ends
    with it.  Turns after the last reply, or all turns where there is none,
    give one more example without trainable text, so that no turn is lost.

    Turns are ordered by number, null numbers first; ties by role and text.
    Null roles and texts count as empty, repeated rows as repeated turns, and
    rows without a conversation id form one conversation.  Other columns are
    ignored.  The examples of one conversation are made one at a time.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rendered = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"), escape(text), F.lit(END + "\n"))
    conversations = (
        turns.select(
            "conv_id",
            F.struct(
                "turn",
                role.alias("role"),
                text.alias("text"),
                rendered.alias("rendered"),
                F.char_length(escape(text)).alias("size"),
            ).alias("t"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    count = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("turns", i)["role"] == "assistant")
    ends = F.array_union(replies, F.array(count))
    last = F.element_at("turns", F.col("end"))
    stop = F.char_length("text") - len(END + "\n")
    trained = last["role"] == "assistant"
    return (
        conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .withColumn("text", F.array_join(F.slice("turns", 1, F.col("end"))["rendered"], ""))
        .select(
            "conv_id",
            "example",
            "text",
            F.when(trained, stop - last["size"]).otherwise(0).alias("loss_start"),
            F.when(trained, stop).otherwise(0).alias("loss_end"),
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations as the formatted examples hold them.

    Returns conv_id, turns (role and text, in order), replies (the trainable
    texts, in order) and formatted_chars (code points over all examples).
    """
    loss = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    trained = F.when(F.col("loss_end") > 0, F.struct("example", unescape(loss).alias("text")))
    whole = F.split(F.col("whole"), r"<\|im_end\|>\n")
    parsed = F.transform(
        F.slice(whole, 1, F.size(whole) - 1),
        lambda turn: F.struct(
            unescape(
                F.replace(F.replace(F.substring_index(turn, "\n", 1), F.lit(START)), F.lit("<|n|>"), F.lit("\n"))
            ).alias("role"),
            unescape(F.substring(turn, F.instr(turn, "\n") + 1, F.char_length(turn))).alias("text"),
        ),
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("whole"),
            F.sort_array(F.collect_list(trained))["text"].alias("replies"),
            F.sum(F.char_length("text")).alias("formatted_chars"),
        )
        .select("conv_id", parsed.alias("turns"), "replies", "formatted_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up, from the output alone, what it holds.

    Returns conv_id, n_turns, turns_sha256 (each turn's role and text, a line
    feed after either), loss_chars and loss_sha256 (all trainable text, joined
    without separators) and formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("replies", "")
    return read_back(training_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
