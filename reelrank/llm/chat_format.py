"""Training texts from the event log of a chat service.

Each event concerns one message of one conversation:

==============  ===============================================================
``add``         opens the message with its role and first text
``delta``       adds a streamed piece of text to its end
``edit``        replaces its text
``regenerate``  discards its text; the deltas that follow write it anew
``remove``      takes it out of the conversation
==============  ===============================================================

Events are folded message by message, in the order of ``seq``, so a conversation with many
events is spread over its messages.  A conversation's messages, in the order in which they
were opened, are then rendered into one text::

    <turn>user
    text
    </turn>

``<turn>`` and ``</turn>`` inside texts get a backslash behind their ``<``, and one more if
they have some there already, so the marks stand for turns alone and ``read`` gives every text back.
``loss`` lists the places of the assistant's texts in the rendered text, in code points.

Defined results for odd input: an event delivered again counts once;
different events with one ``seq`` apply by kind and text; a null text is empty; a null role
is read back as empty; an unknown kind has no effect on the text; a message whose first event
is no ``add`` is opened by that event; an ``edit`` or ``delta`` after ``remove`` does not bring
it back; a null conversation or message id is one of its own; a conversation without messages
left is absent, and a table without rows gives a result without rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
RESETS = ("add", "edit", "regenerate")
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def _role_line(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\")  # an escaped backslash cuts, so what is left of "\n" is a line end
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def fold(events: DataFrame) -> DataFrame:
    """``conv_id, message_id, opened, role, text`` of every message left after all events."""
    keys = ["conv_id", "message_id"]
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    whole = events.groupBy(*keys).agg(
        F.min("seq").alias("opened"), F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.max(F.coalesce(F.col("kind") == "remove", F.lit(False))).alias("removed"),
        F.array_sort(F.collect_set(event)).alias("log"))
    # What stands before the last event that sets the text anew is gone.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i)))
    texts = F.filter("log", lambda e, i: (i >= F.coalesce(F.col("last"), F.lit(0)))
                     & e["kind"].isin("add", "edit", "delta"))
    return whole.where(~F.col("removed")).withColumn("last", last).select(
        *keys, "opened", "role", F.array_join(F.transform(texts, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted`` and ``loss``, the ``start`` and ``end`` of each text to learn."""
    head = F.concat(F.lit(OPEN), _role_line(F.col("role")), F.lit("\n"))
    parts = messages.withColumn("head", head).withColumn("body", escape(F.coalesce("text", F.lit(""))))
    piece = F.concat("head", "body", F.lit(f"\n{CLOSE}\n"))
    order = Window.partitionBy("conv_id").orderBy("opened", "message_id", "role", "text")
    parts = parts.withColumn("piece", piece).withColumn("place", F.row_number().over(order)).withColumn(
        "first", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        - F.length("piece") + F.length("head"))
    turn = F.struct("place", "piece", F.when(F.col("role") == LEARNED_ROLE, F.struct(
        F.col("first").alias("start"), (F.col("first") + F.length("body")).alias("end"))).alias("span"))
    turns = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"))


def format_chats(events: DataFrame) -> DataFrame:
    """One training text per conversation, from its event log (see ``render``)."""
    return render(fold(events))


def read(formatted: Column) -> Column:
    """The turns of a rendered text: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, f"\n{CLOSE}\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        _role(F.regexp_extract(p, f"^{OPEN}([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, f"^{OPEN}[^\n]*\n", "")).alias("text")))


def learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before they were rendered."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"),
                                                            (s["end"] - s["start"]).cast("int"))))
