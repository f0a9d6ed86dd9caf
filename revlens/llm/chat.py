"""Training text from logs of chats.

A chat service logs events rather than messages: a message begins, its text streams in as
deltas, is edited, or is generated anew. :func:`fold_events` replays each conversation's log
into its final messages. :func:`format_chats` renders these with a template that marks each turn,
and tells the text to learn from (what the assistant says) from the text that only gives
context. :func:`read_chats` turns the result back into the messages.

Template: ``<turn>ROLE<text>TEXT</turn>`` and a line break for each turn. Where a role or text
itself contains one of the three marks, a backslash is set after its ``<``; marks that already
have backslashes there get one more. Reading takes one away, so every text survives.

Null roles and texts count as empty. A log may deliver an event twice: events of a message
with equal ``seq`` count once. Messages that begin with equal ``seq`` are ordered by role, then text.
An empty log gives an empty result. Each conversation becomes one value, so it must fit the 2 GB
that Spark allows for one, as must any training record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events that discard what a message said before.
RESTARTS = ("start", "edit", "regenerate")
LEARNED_ROLES = ("assistant",)
TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
_MARKS = r"(\\*(?:/?turn|text))>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKS}", r"<\\$1>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKS}", "<$1>")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id`` and its final ``turns`` (``role``, ``text``), replayed from a log of events.

    ``events`` has ``conv_id``, ``message`` (which message it belongs to), ``seq`` (its place in the
    log, of any type that sorts), ``kind``, ``role`` and ``text``. A ``start``, an ``edit`` and a
    ``regenerate`` replace the text so far by their own, or by none; a ``delta`` adds to it. Events of
    other kinds change nothing. The role is the first one stated.
    """
    log = events.where(F.col("kind").isin("delta", *RESTARTS)).select("conv_id", "message", "seq", "kind", "role", "text")
    # One shuffle serves both groupings.
    messages = log.repartition("conv_id").groupBy("conv_id", "message")
    messages = messages.agg(F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("all"))
    new = lambda x, i: (i == 0) | ~x["seq"].eqNullSafe(F.get("all", i - 1)["seq"])
    messages = messages.select("conv_id", F.filter("all", new).alias("log"))
    restart = F.array_max(F.transform("log", lambda x, i: F.when(x["kind"] != "delta", i + 1)))
    last = F.slice("log", F.coalesce(restart, F.lit(1)), F.size("log"))
    message = F.struct(
        F.get("log", 0)["seq"].alias("seq"),
        F.coalesce(F.get(F.filter("log", lambda x: x["role"].isNotNull()), 0)["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(last, lambda x: x["text"]), "").alias("text"),
    )
    turns = messages.select("conv_id", message.alias("m")).groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m"))
    return turns.select("conv_id", F.transform("m", lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def format_chats(chats: DataFrame, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """``conv_id`` and ``pieces`` of its training text, in order, from ``conv_id`` and ``turns``.

    A piece has ``text`` and ``learned``, whether the training loss counts it. The pieces
    joined are the whole text.
    """
    piece = lambda text, learned: F.struct(text.alias("text"), F.lit(learned).alias("learned"))

    def turn(x: Column) -> Column:
        head, text = F.concat(F.lit(TURN), escaped(x["role"]), F.lit(TEXT)), escaped(x["text"])
        return F.when(
            x["role"].isin(*learned_roles), F.array(piece(head, False), piece(text, True), piece(F.lit(END), False))
        ).otherwise(F.array(piece(F.concat(head, text, F.lit(END)), False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", turn)).alias("pieces"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote: ``formatted`` (the whole text), its ``turns``, and the ``learned`` text."""
    whole = formatted.withColumn("formatted", F.array_join("pieces.text", ""))
    said = F.filter("pieces", lambda x: x["learned"])

    def turn(x: Column) -> Column:
        role = F.substring_index(x, TEXT, 1)
        text = F.substr(x, F.length(role) + len(TEXT) + 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), unescaped(text).alias("text"))

    turns = F.split("formatted", END, -1)
    return whole.select(
        "conv_id",
        "formatted",
        F.transform(F.slice(turns, 1, F.size(turns) - 1), turn).alias("turns"),
        F.array_join(F.transform(said, lambda x: unescaped(x["text"])), "").alias("learned"),
    )
