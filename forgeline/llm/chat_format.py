"""Rebuild chats from their event logs and render them as training text.

A log holds one row per event: ``conv_id``, ``turn``, ``seq`` (order of
arrival), ``kind``, ``role``, ``text``.

===============  ============================================================
kind             effect on its turn
===============  ============================================================
``message``      starts a message with this text (also any unknown kind, null)
``delta``        appends streamed text to the message
``edit``         replaces the text so far
``regenerate``   discards the text so far and all later turns seen until then;
                 the events that follow build the new answer
===============  ============================================================

Messages are ordered by turn, then arrival; events that tie are ordered by
role and text, so the result never depends on how the rows were stored.  A
null text is empty, a null role is the empty role, null turns come first, and
a null ``conv_id`` is one conversation.  Extra columns are ignored.

Rendering wraps every message in three control strings and escapes anything in
roles and texts that could be read as one, so ``parse`` recovers the exact
turns.  The result is a list of segments, each flagged as trained on or not:
only assistant texts carry loss, never the markers around them.

A conversation is one row of the result, so it has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash before the bar of ``<|`` (or ``<\\|``, ``<\\\\|`` ...), so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take back the backslash that ``escape`` added."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of every conversation: ``conv_id, turn, part, role, text``.

    ``part`` numbers the messages that share a turn.  All steps use one shuffle, by conversation.
    """
    kind = F.coalesce("kind", F.lit("message"))
    log = events.select(
        "conv_id",
        "turn",
        "seq",
        F.when(kind.isin("delta", "edit", "regenerate"), kind).otherwise("message").alias("kind"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    arrival = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")
    so_far = arrival.rowsBetween(Window.unboundedPreceding, 0)
    discarded_at = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier_turns)
    live = log.withColumn("discarded_at", discarded_at).where(
        F.col("discarded_at").isNull() | F.col("seq").isNull() | (F.col("seq") > F.col("discarded_at"))
    )
    versions = live.select(
        "*",
        F.row_number().over(arrival).alias("at"),
        F.sum((F.col("kind") == "message").cast("int")).over(so_far).alias("part"),
        F.sum((F.col("kind") != "delta").cast("int")).over(so_far).alias("version"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("at", "version", "role", "text")))
    return (
        versions.groupBy("conv_id", "turn", "part")
        .agg(pieces.alias("pieces"), F.max("version").alias("last"))
        .select(
            "conv_id",
            "turn",
            "part",
            F.coalesce(F.get(F.filter("pieces.role", lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
            F.array_join(
                F.transform(F.filter("pieces", lambda p: p["version"] == F.col("last")), lambda p: p["text"]), ""
            ).alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments``: the text to train on, in order, as ``(text, loss)`` pieces."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "part", "role", "text")))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda m: F.array(
                F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(m["text"]).alias("text"), (m["role"] == TRAINED_ROLE).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole training text of one conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """Everything under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, exactly as they went in."""
    marker = TURN.replace("|", r"\|")
    return F.transform(
        F.filter(F.split(formatted, marker), lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render it: ``conv_id, formatted, segments``."""
    return render(fold_events(events)).select("conv_id", formatted_text(F.col("segments")).alias("formatted"), "segments")


def message_events(rows: DataFrame) -> DataFrame:
    """A table of finished messages (``conv_id, turn, role, text``) as an event log."""
    return rows.select(
        "conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def format_digests(events: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests read back from the formatted text, to compare exports without their texts."""
    read = format_conversations(events).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
