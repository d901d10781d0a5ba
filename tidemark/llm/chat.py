r"""Chat formatting with a grammar that gives every turn back exactly.

A conversation is rendered as ``<|turn|>role<|text|>text<|end|>`` per turn,
each followed by a newline.  Content that this grammar would misread is
escaped with a backslash after the ``<`` of each control string; the parser
removes one backslash again.  A turn is escaped only if parsing its plain
rendering doesn't give its role and text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def _escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def _unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse_conversation(formatted: Column) -> Column:
    """The (role, text) turns of a rendered text, in order."""
    rendered = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda x: x != "")

    def turn(rendered: Column) -> Column:
        parts = F.split(F.substring(rendered, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.struct(_unescape(parts[0]).alias("role"), _unescape(F.coalesce(F.get(parts, F.lit(1)), F.lit(""))).alias("text"))

    return F.transform(rendered, turn)


def render_turns(conversations: DataFrame) -> DataFrame:
    """Add each turn's rendering to its row: header, content and rendered (header, content, end).

    A null role or text is an empty one.
    """
    clean = conversations.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    plain = clean.withColumn("_parsed", parse_conversation(_render(F.col("role"), F.col("text"))))
    same = F.coalesce((F.size("_parsed") == 1) & (F.col("_parsed")[0] == F.struct("role", "text")), F.lit(False))
    kept = plain.withColumn("_same", same)
    role = F.when(F.col("_same"), F.col("role")).otherwise(_escape(F.col("role")))
    text = F.when(F.col("_same"), F.col("text")).otherwise(_escape(F.col("text")))
    return kept.withColumns({"header": F.concat(F.lit(TURN), role, F.lit(TEXT)), "content": text}).drop("_parsed", "_same")


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask, n_turns.

    Turns are ordered by turn, then role and text (nulls first); repeated rows
    stay.  Rows without a conv_id form one conversation.  ``loss_mask`` lists
    runs of characters of ``formatted`` in order, each (skipped, trained):
    what is trained on is the content of ``trained_role``, without its markers.
    """
    rendered = render_turns(conversations.select("conv_id", "turn", "role", "text"))
    trained = F.when(F.col("role") == trained_role, F.length("content")).otherwise(0)
    whole = F.length("header") + F.length("content") + len(END)
    turns = rendered.select("conv_id", F.struct(
        "turn", "role", "text", F.concat("header", "content", F.lit(END)).alias("rendered"),
        F.length("header").alias("before"), trained.alias("trained"), whole.alias("whole"),
    ).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    runs = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t.before.alias("skipped"), t.trained.alias("trained")),
        F.struct((t.whole - t.before - t.trained).alias("skipped"), F.lit(0).alias("trained")),
    )))
    return grouped.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t.rendered), "").alias("formatted"),
        runs.alias("loss_mask"), F.size("turns").cast("long").alias("n_turns"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read back, from the output, what each one holds and trains on."""
    read = format_conversations(conversations).withColumn("turns", parse_conversation(F.col("formatted")))
    # Each turn has two runs of the mask; the first one covers its content where it is trained on.
    trained = let(F.struct("turns", "loss_mask"), lambda r: F.filter(r.turns, lambda t, i: r.loss_mask[i * 2].trained > 0))
    read = read.withColumn("loss_text", F.array_join(F.transform(trained, lambda t: t.text), ""))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
