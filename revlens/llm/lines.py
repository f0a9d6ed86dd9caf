"""Removal of runs of lines that occur earlier in the corpus.

A line of ``few_words`` words or more makes a run alone; shorter ones count only in a
run of ``min_lines`` consecutive lines. Runs are matched with their first place in the
corpus by a hash of all their lines, and later ones are deleted.

A copied stretch may begin or end inside a line. So each run is also filed together
with the first words of the line after it, and with the last words of the line before
it. Where both stand earlier, too, the neighbouring lines are compared word by word, and
the words they share next to the run are deleted as well. The first or last
``long_words`` words of a line are a passage in themselves and extend in the same way,
whatever stands around them.

Order is that of ``doc_id``, then of lines within a document. Lines without a
word are passed over: they neither count nor separate, and go only when they lie
inside a deleted run. A null text stays null and an empty one empty; a text
whose lines are all repeats becomes empty. Rows that share a ``doc_id`` count as
one document, and rows without one are never changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored

MIN_LINES = 2
FEW_WORDS = 3
LONG_WORDS = 50
SPACES = " \t\n\x0b\f\r"
A_SPACE, A_WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
#: Which part of a line a match covers.
WHOLE, BEGINNING, END = 0, 1, 2


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` needs it for each item of an array."""
    return F.transform(F.array(value), use)[0]


def line_keys(docs: DataFrame, min_lines: int, few_words: int, long_words: int) -> DataFrame:
    """``doc_id``, ``first_line``, ``last_line``, ``part`` and ``key``: what can be found again, by hash."""
    trimmed = lambda x: F.btrim(x, F.lit(SPACES))

    def described(x: Column, i: Column) -> Column:
        def line(words: Column) -> Column:
            part = lambda first, count: F.when(F.size(words) >= count, F.xxhash64(F.slice(words, first, count)))
            return F.struct(
                i.alias("line"),
                F.xxhash64(x).alias("hash"),
                part(1, few_words).alias("begins"),
                part(-few_words, few_words).alias("ends"),
                part(1, long_words).alias("long_begins"),
                part(-long_words, long_words).alias("long_ends"),
            )

        return F.when(trimmed(x) != "", _with(F.split(trimmed(x), f"{A_SPACE}+", -1), line))

    numbered = F.transform(F.split("text", "\n", -1), described)
    solid = F.filter(numbered, lambda x: x.isNotNull())

    def run(start: Column, size: int) -> Column:
        part = F.slice("solid", start + 1, size)
        return F.struct(
            part[0].alias("first"),
            part[size - 1]["line"].alias("last_line"),
            F.xxhash64(part["hash"]).alias("run"),
            F.get("solid", start - 1).alias("before"),
            F.get("solid", start + size).alias("after"),
            F.lit(size == 1).alias("alone"),
        )

    starts = F.sequence(F.lit(0), F.size("solid") - 1)
    has_short = lambda i: F.exists(F.slice("solid", i + 1, min_lines), lambda x: x["begins"].isNull())
    several = F.filter(starts, lambda i: (i + min_lines <= F.size("solid")) & has_short(i))
    alone = F.filter(starts, lambda i: F.get("solid", i)["begins"].isNotNull())
    runs = F.concat(F.transform(several, lambda i: run(i, min_lines)), F.transform(alone, lambda i: run(i, 1)))

    def key(first: str, last: str, part: int, *of: str) -> Column:
        known = F.lit(True)
        for x in of:
            known &= F.col(x).isNotNull()
        return F.struct(
            F.col(first).alias("first_line"),
            F.col(last).alias("last_line"),
            F.lit(part).alias("part"),
            F.when(known, F.xxhash64(F.lit(part), *of)).alias("key"),
        )

    keys = F.array(
        key("first.line", "last_line", WHOLE, "run"),
        key("after.line", "after.line", BEGINNING, "run", "after.begins"),
        key("before.line", "before.line", END, "run", "before.ends"),
        F.when(F.col("alone"), key("first.line", "first.line", BEGINNING, "first.long_begins")),
        F.when(F.col("alone"), key("first.line", "first.line", END, "first.long_ends")),
    )
    found = docs.select("doc_id", solid.alias("solid")).where(F.size("solid") > 0).select("doc_id", F.inline(runs))
    return found.select("doc_id", F.inline(keys)).where("key is not null")


def repeated_lines(docs: DataFrame, min_lines: int, few_words: int, long_words: int) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and which line has it ``whole``, its ``beginning`` or its ``end`` earlier."""
    keys = stored(line_keys(docs, min_lines, few_words, long_words), "line-keys")
    place = F.struct("doc_id", F.col("first_line").alias("line"))
    first = keys.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    found = keys.join(first.select("key", "first"), "key").where(place > F.col("first"))
    of = lambda part: F.min(F.when(F.col("part") == part, F.col("first")))
    return (
        found.where("doc_id is not null")
        .select("doc_id", F.explode(F.sequence("first_line", "last_line")).alias("line"), "part", "first")
        .groupBy("doc_id", "line")
        .agg(of(WHOLE).alias("whole"), of(BEGINNING).alias("beginning"), of(END).alias("end"))
    )


def _shared(words: Column, others: Column) -> Column:
    """How many words two lists have in common before the first difference; null if one is null."""
    plain = lambda x: F.btrim(x, F.lit(SPACES))
    differs = F.array_position(F.zip_with(words, others, lambda a, b: plain(a).eqNullSafe(plain(b))), False)
    return F.when(differs > 0, differs - 1).when(differs == 0, F.size(words)).cast("int")


def _rest(line: Column, beginning: Column, end: Column) -> Column:
    """``line`` without the words it begins with like ``beginning`` and ends with like ``end``; null if none is left."""
    words = lambda x: F.split(x, rf"(?<={A_WORD})(?={A_SPACE}+{A_WORD})", -1)  # each with the space before it

    def cut(own: Column) -> Column:
        begin = F.coalesce(_shared(own, words(beginning)), F.lit(0))
        stop = F.coalesce(_shared(F.reverse(own), F.reverse(words(end))), F.lit(0))
        left = F.array_join(F.slice(own, begin + 1, F.greatest(F.size(own) - begin - stop, F.lit(0))), "")
        return F.when(left != "", F.when(begin > 0, F.ltrim(left, F.lit(SPACES))).otherwise(left))

    return _with(words(line), cut)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, few_words: int = FEW_WORDS, long_words: int = LONG_WORDS
) -> DataFrame:
    """``docs`` with the repeated lines and parts of lines taken out of ``text``; all rows and columns stay."""
    found = stored(repeated_lines(docs, min_lines, few_words, long_words), "repeated-lines")
    sides = F.array(*(F.struct(F.lit(x).alias("side"), F.col(x).alias("of")) for x in ("beginning", "end")))
    partly = found.where("whole is null").select("doc_id", "line", F.inline(sides)).where("of is not null")
    earlier = docs.select(F.col("doc_id").alias("of_doc"), F.posexplode(F.split("text", "\n", -1)).alias("of_line", "like"))
    like = lambda side: F.max(F.when(F.col("side") == side, F.col("like"))).alias(side)
    parts = (
        partly.join(earlier, (F.col("of.doc_id") == F.col("of_doc")) & (F.col("of.line") == F.col("of_line")))
        .groupBy("doc_id", "line")
        .agg(like("beginning"), like("end"))
    )
    nothing = F.lit(None).cast("string")
    whole = found.where("whole is not null").select("doc_id", "line", nothing.alias("beginning"), nothing.alias("end"))
    changes = whole.union(parts).groupBy("doc_id").agg(F.collect_list(F.struct("line", "beginning", "end")).alias("changes"))
    changed = changes["changes"]

    def rest(lines: Column) -> Column:
        same = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), changed["line"])
        piece = lambda i, text: F.struct(i.alias("line"), text.alias("text"))
        partial = F.filter(changed, lambda x: x["beginning"].isNotNull() | x["end"].isNotNull())
        cut = F.transform(partial, lambda x: piece(x["line"], _rest(F.get(lines, x["line"]), x["beginning"], x["end"])))
        kept = F.concat(F.transform(same, lambda i: piece(i, F.get(lines, i))), cut)
        return F.array_join(F.sort_array(kept)["text"], "\n")  # lines without a rest are null and left out

    text = F.when(changed.isNull(), docs["text"]).otherwise(_with(F.split(docs["text"], "\n", -1), rest))
    joined = docs.join(changes, docs["doc_id"] == changes["doc_id"], "left")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
