"""Chat logs rebuilt from their events and rendered for training.

A log holds one row per event: a ``message``, a streamed ``delta`` that adds to
its message, an ``edit`` that replaces it, or a ``regenerate`` that replaces it
and voids what was said after it.  Events meet once, partitioned by
conversation, are folded into final messages and rendered with markers that no
text can forge: texts and roles have their ``&`` and ``<`` escaped, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (any orderable key of the message the
    event belongs to), ``seq``, ``kind``, ``role`` and ``text``.  A message's text
    is its newest ``message``, ``edit`` or ``regenerate`` event followed by the
    deltas after that; a message with deltas alone starts empty.  Messages whose
    events all precede a regeneration of an earlier message are dropped.  Events
    of one message that share ``seq`` apply by kind and text, so the result never
    depends on row order.  Null roles and texts are empty; a null ``kind`` counts
    as ``message``; null conversations form one.
    """
    rows = events.select(
        "conv_id",
        "message",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    event = F.struct("seq", (F.col("kind") == "delta").alias("delta"), "kind", "role", "text")
    base = F.when(F.col("kind") != "delta", event)
    folded = (
        rows.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(
            F.max(base).alias("base"),
            F.max("seq").alias("last_seq"),
            F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("reset_seq"),
            F.sort_array(F.collect_list(F.when(F.col("kind") == "delta", event))).alias("deltas"),
        )
    )
    later = F.filter("deltas", lambda d: F.col("base").isNull() | (d["seq"] >= F.col("base.seq")))
    messages = folded.select(
        "conv_id",
        "message",
        "last_seq",
        "reset_seq",
        F.coalesce("base.role", F.get("deltas", F.lit(0))["role"]).alias("role"),
        F.concat(F.coalesce("base.text", F.lit("")), F.array_join(F.transform(later, lambda d: d["text"]), "")).alias("text"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    reset = F.max("reset_seq").over(earlier)
    return (
        messages.withColumn("__reset", reset)
        .where(F.col("__reset").isNull() | F.col("last_seq").isNull() | (F.col("last_seq") > F.col("__reset")))
        .select("conv_id", "message", "role", "text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its loss mask.

    ``loss`` has one (start, length) per turn, counted in code points from the
    start of the turn's own rendering: the assistant's escaped text, or length 0.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.length(text)).otherwise(0)
    turn = F.struct(
        "message",
        F.concat(head, text, F.lit(END)).alias("shown"),
        F.struct(F.length(head).alias("start"), learned.alias("length")).alias("loss"),
    )
    return (
        messages.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
            F.transform("turns", lambda t: t["loss"]).alias("loss"),
        )
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) that a rendered conversation holds."""
    pieces = F.split(formatted, END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def read_loss(formatted: Column | str, loss: Column | str) -> Column:
    """The texts under the loss mask, in order."""
    pieces = F.split(formatted, END)
    return F.transform(
        F.filter(F.arrays_zip(pieces.alias("piece"), F.col(loss).alias("mask")), lambda z: z["mask"]["length"] > 0),
        lambda z: unescaped(F.substr(z["piece"], z["mask"]["start"] + 1, z["mask"]["length"])),
    )


def digests(rendered: DataFrame) -> DataFrame:
    """What each rendered conversation holds, read back from its output."""
    told = rendered.withColumn("__turns", read_turns("formatted")).withColumn(
        "__loss", F.array_join(read_loss("formatted", "loss"), "")
    )
    said = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("__turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("__loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("__loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Conversation rows as message events, each row its own message.

    Rows that share ``conv_id`` and ``turn`` stay apart, ordered by role and text.
    """
    copy = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return conversations.select(
        "conv_id",
        F.struct("turn", copy.alias("copy")).alias("message"),
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
