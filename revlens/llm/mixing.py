"""Mixing of sources to target weights.

Each source's documents are packed, in a lasting random order, into blocks of
``block_words`` words. Every source gets as many slots as its target needs: whole
passes over its blocks, then part of one. A slot's block comes from a
pseudorandom permutation of the source's block numbers, another one for each pass,
so no block comes up again before all have. Each slot draws its output shard,
which makes a shard's counts per source multinomial while the totals stay exact.
Slots and blocks are joined by source and block number.

The same table always gives the same mix. Null sources form one source; null and
empty texts hold no words and are never drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.store import stored

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARDS = 64
#: A source's documents are placed, and its slots made, in so many independent parts.
CELLS = 4096
#: Primes by which block numbers are multiplied; no number of blocks has all as divisors.
PRIMES = (7_368_787, 9_999_991, 15_485_863)


def words_of(text: str | Column) -> Column:
    """The text's words, none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES, -1), "")


def source_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of every row."""
    return docs.select("doc_id", "source", F.size(words_of("text")).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from ``source`` and ``size`` of each document.

    The sources, in code point order with null last, take the weights in turn and
    share the total of all sizes. No target exceeds ``max_repeats`` times its source;
    what that leaves goes to the other sources by their weights.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rest = lambda c: F.sum(c).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": turn, "most": F.col("source_size") * max_repeats})
        # What each weight unit gets if all sources with relatively less room are full.
        .withColumn(
            "unit",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / rest("weight"),
        )
        .withColumn("unit", F.max(F.when(F.col("most") >= F.col("unit") * F.col("weight"), F.col("unit"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("most").cast("double"), F.coalesce(F.col("unit") * F.col("weight"), F.lit(0.0))).alias("target"),
        )
    )


def word_blocks(docs: DataFrame, sizes: DataFrame, block_words: int, with_text: bool) -> DataFrame:
    """The pieces of each document in its source's blocks; ``sizes`` are those of ``docs``.

    ``source``, ``block``, ``place`` of the piece in the block, ``doc_id``, ``first_word`` of
    the piece in the document, ``n_words`` and, on request, ``text``.
    """
    cell = Window.partitionBy("source", "cell")
    earlier = cell.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cells = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    sized = sizes.select("*", cells)
    if with_text:
        sized = docs.select("doc_id", "source", "text", F.size(words_of("text")).cast("bigint").alias("size"), cells)
    starts = (
        sizes.groupBy("source", cells)
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("cell_source"),
            F.col("cell").alias("cell_number"),
            F.coalesce(
                F.sum("words").over(
                    Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("cell_start"),
        )
    )
    start = F.col("cell_start") + F.col("in_cell")
    end = start + F.col("size")
    def piece(block: Column) -> Column:
        first = F.greatest(block * block_words, start)
        count = F.least((block + 1) * block_words, end) - first
        fields = [
            block.alias("block"),
            (first - block * block_words).alias("place"),
            (first - start).alias("first_word"),
            count.alias("n_words"),
        ]
        if with_text:
            part = F.slice("words", (first - start).cast("int") + 1, count.cast("int"))
            fields.append(F.array_join(part, " ").alias("text"))
        return F.struct(*fields)

    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    return (
        sized.withColumn("in_cell", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where("size > 0")
        .join(starts, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_number")))
        .withColumn("words", words_of("text") if with_text else F.lit(None))
        .select("source", "doc_id", F.inline(F.transform(blocks, piece)))
    )


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """``number`` (0 up to ``count``) through a pseudorandom permutation chosen by ``key``."""
    prime = F.lit(PRIMES[-1])
    for p in PRIMES[:-1]:
        prime = F.when(count % p != 0, p).otherwise(prime)
    spread = lambda x, salt: F.pmod(x * prime + F.pmod(F.xxhash64(*key, F.lit(salt)), count), count)
    number = spread(number, 1)
    group = F.floor(number / 1024)
    turned = group * 1024 + F.pmod(number + F.pmod(F.xxhash64(*key, group), F.lit(1024)), F.lit(1024))
    return spread(F.when((group + 1) * 1024 <= count, turned).otherwise(number), 2)


def draw_slots(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """The mix's slots: ``shard``, ``slot``, ``source``, the ``block`` each takes, and how many words of it at most."""
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("words") / F.col("source_size"))
    rest = F.col("words") - passes * F.col("source_size")
    slots = passes * blocks + F.ceil(rest / block_words)
    in_part = F.least(F.lit(CELLS), F.col("slots") - F.col("part") * CELLS)
    number = F.col("part") * CELLS + F.col("step")
    in_pass = number % F.col("blocks")
    key = F.coalesce(F.xxhash64("source"), F.lit(0))
    turn = F.floor(number / F.col("blocks"))
    last = F.when(number == F.col("slots") - 1, F.col("rest") - F.floor((F.col("rest") - 1) / block_words) * block_words)
    return (
        targets.withColumn("words", F.round("target").cast("bigint"))
        .where("words > 0")
        .select("source", blocks.alias("blocks"), slots.alias("slots"), rest.alias("rest"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / CELLS))).alias("part"))
        .repartition("source", "part")
        .select("*", F.explode(F.sequence(F.lit(0), in_part.cast("int") - 1)).alias("step"))
        .select(
            F.pmod(F.xxhash64(key, number, F.lit("shard")), F.lit(shards)).alias("shard"),
            F.xxhash64(key, number, F.lit("slot")).alias("slot"),
            "source",
            permuted(in_pass, F.col("blocks"), key, turn).alias("block"),
            F.when(F.col("rest") > 0, last).alias("at_most"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    with_text: bool = True,
) -> DataFrame:
    """The mixed corpus in pieces of documents.

    Ordered by ``shard``, ``slot``, ``place``, the pieces' ``text`` (``n_words`` words from
    ``first_word`` of ``doc_id``, joined by spaces) is the training text. Without it,
    the result only tells which words are drawn, and no text is moved.
    """
    sizes = stored(source_sizes(docs), "sizes")
    slots = draw_slots(source_targets(sizes, weights, max_repeats), block_words, shards)
    pieces = word_blocks(docs, sizes, block_words, with_text).withColumnRenamed("source", "piece_source")
    words = F.least("n_words", F.coalesce("at_most", F.lit(block_words)) - F.col("place"))
    columns = ["shard", "slot", "place", "source", "doc_id", "first_word", words.alias("n_words")]
    if with_text:
        cut = F.call_function("substring_index", F.col("text"), F.lit(" "), words.cast("int"))
        columns.append(F.when(words == F.col("n_words"), F.col("text")).otherwise(cut).alias("text"))
    same = F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("block") == F.col("piece_block"))
    # Spark can't foresee how many rows the slots expand to, so it mustn't broadcast them.
    return slots.hint("merge").join(pieces.withColumnRenamed("block", "piece_block"), same).where(words > 0).select(*columns)
