"""Rebuild conversations from their event log and render them for training.

Chat services log events, not final messages: a message starts, its text streams
in as deltas, users edit their turns, answers are generated anew.  The events of a
conversation, in sequence, fold into the messages as they stood at the end.
Each conversation is then rendered as one text with a mask of what to learn.

Template: ``<|role|>text<|end|>`` and a line feed for each message.  Inside texts
and roles, ``<``, ``>`` and the backslash are written as a backslash and a letter, so
a text that contains the template's own marks cannot end its turn, and the original
can be read back.

Nulls: a null text reads as empty, a null role as an empty role; events without a
conversation form one of their own; events without a message id or sequence
number come first.  Repeated events repeat their effect, so a log that may
deliver twice needs its sequence numbers deduplicated first.  Events of an unknown
kind do nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Event kinds that set a message's text anew; ``delta`` appends to it, ``remove`` drops the message.
RESTARTS = ("message", "edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message`` (its place in the
    conversation), ``kind``, ``role`` and ``text``.  A message keeps the role it
    had last.
    """
    step = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    numbered = F.transform("steps", lambda s, i: F.when(s.kind.isin(*RESTARTS, "remove"), i))
    last = F.coalesce(F.array_max(numbered), F.lit(0))
    alive = F.slice("steps", F.col("last") + 1, F.size("steps"))
    texts = F.transform(F.filter(alive, lambda s: s.kind.isin(*RESTARTS, "delta")), lambda s: s.text)
    roles = F.filter(F.transform("steps", lambda s: s.role), lambda r: r.isNotNull())
    return (
        messages.withColumn("last", last)
        .where(~F.coalesce(F.get("steps", F.col("last")).kind == "remove", F.lit(False)))
        .select("conv_id", "message", F.get(roles, F.size(roles) - 1).alias("role"), F.array_join(texts, "").alias("text"))
    )


#: How the template's characters are written inside texts; the backslash goes first and comes back last.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    """``text`` without any ``<`` or ``>``, reversibly."""
    for mark, code in ESCAPES:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for mark, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places in ``formatted``, counted in characters from
    0, that hold the texts of the role to ``learn``.
    """
    turn = F.struct(
        "message",
        escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done.at + F.length(t.role) + F.length(t.text) + 12).alias("at"),
            F.when(
                t.learn,
                F.concat(
                    done.spans,
                    F.array(F.struct((done.at + F.length(t.role) + 4).alias("start"), F.length(t.text).alias("length"))),
                ),
            ).otherwise(done.spans).alias("spans"),
        ),
    )
    lines = F.transform("turns", lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>"), t.text, F.lit("<|end|>\n")))
    return turns.select("conv_id", F.array_join(lines, "").alias("formatted"), spans.spans.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Rendered rows with their ``turns`` (role and text) and ``learned`` (texts under the mask) read from them."""
    ends = F.split("formatted", r"<\|end\|>\n")
    parts = F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda t: F.split(F.substring(t, 3, 1 << 30), r"\|>", 2))
    turns = F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))
    learned = F.transform(
        "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s.start + 1, s.length))
    )
    return formatted.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))
