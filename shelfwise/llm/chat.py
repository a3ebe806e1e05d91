"""Chat transcripts from event logs, in a reversible training format.

A chat service doesn't store messages but what happened: a message is opened, text
arrives in deltas, an edit replaces it, a regeneration starts it over.  The events of
a conversation are folded in sequence into its final messages, and these are written
as one text in which control strings mark the turns.  Control strings inside messages
are escaped, so the text can be read back exactly.  Everything here is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The format of a turn: TURN role TEXT text END.  No escaped text contains "<|".
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """The text with a backslash before every backslash and inside every "<|"."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """Inverse of `escaped`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of an event log.

    Columns of the log: conv_id; seq, the order within a conversation; message, the number
    of the message; kind; role; text.  Kinds: `open` begins a message and names its role;
    `delta` adds text; `edit` replaces all text so far; `regenerate` drops all text so far.
    Null texts and roles count as empty, and events of other kinds change nothing.  Events
    with equal seq apply in the order of kind, role and text.  Messages without any event
    of these kinds stay empty.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    # What came before the last edit or regeneration no longer matters.
    last = F.coalesce(F.array_max(F.transform("log", lambda e, n: F.when(e["kind"].isin("edit", "regenerate"), n))), F.lit(0))
    live = F.filter(F.slice("log", last + 1, F.size("log")), lambda e: e["kind"].isin("delta", "edit"))
    roles = F.filter("log", lambda e: e["kind"] == "open")
    return log.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss.

    `loss` lists (start, length) of the text of every message of `learned_role`, in
    characters of `formatted` from 0 on.  Messages stand in the order of `message`.
    """
    parts = messages.select(
        "conv_id", "message", "role", F.concat(F.lit(TURN), escaped("role"), F.lit(TEXT)).alias("head"), escaped("text").alias("body")
    ).withColumn("size", F.length("head") + F.length("body") + len(END))
    before = Window.partitionBy("conv_id").orderBy("message", "role", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    turn = F.struct("start", F.concat("head", "body", F.lit(END)).alias("part"))
    span = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["part"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        cut = F.instr(part, TEXT)
        return F.struct(
            unescaped(F.substring(part, F.lit(len(TURN) + 1), cut - len(TURN) - 1)).alias("role"),
            unescaped(F.substring(part, cut + len(TEXT), F.length(part))).alias("text"),
        )

    return F.transform(turns, turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
