"""The prefix trie of conversations: which begin alike, and how much text that shares.

A node stands for a sequence of first turns, the root for none. Identical conversations
are first collapsed into one weighted sequence each, so a conversation that was logged a
million times costs as much as one. Sequences that are proper prefixes of others are told
from the leaves by an anti join, and the prefixes of all sequences are then aggregated by
weight into nodes.

A sequence is identified by two 64-bit hashes over its turns and their positions, combined
by exclusive or. A prefix's hash is therefore a running value, and its parent's hash follows
from it. All running values are worked out in blocks of ``BLOCK`` turns, so no task holds a
whole conversation, and texts are hashed before anything is shuffled.

Null roles and texts count as empty. Turns come in the order of ``turn``, null first; rows
with the same ``turn`` by role, then by text (its first ``TIE_CHARS`` characters, then its hash).
Repeated rows are turns of their own. Rows without a ``conv_id`` belong to no conversation and
are left out. An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.store import stored

BLOCK = 4096
TIE_CHARS = 64
KEY = ("key1", "key2")
#: Ids are listed in pieces that cover so many bits of them each.
LIST_BITS = 16


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``hash1``, ``hash2`` and ``bytes`` of each turn.

    Turns are sorted over all tasks by range, so a long conversation spans several of
    them, and counted on from task to task.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, TIE_CHARS).alias("start"),
        F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), text, role).alias("hash2"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    order = ["conv_id", "turn", "role", "start", "hash1"]
    # The ids rise with the sort order, and their upper part numbers the task.
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    rows = stored(ranged.select("conv_id", "hash1", "hash2", "bytes", row.alias("row")), "turns")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tasks = tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    place = F.col("row") - F.col("first") + F.col("before") + 1
    return rows.join(tasks, ["conv_id", "task"]).select("conv_id", place.alias("place"), "hash1", "hash2", "bytes")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, given its turns by ``place`` and its ``n_turns``.

    ``turns`` has a row with place 0 for each conversation, whose hashes are ignored. Adds the
    hashes of the prefix (``key1``, ``key2``) and of the one before it (``parent1``, ``parent2``),
    the ``bytes`` of the last turn and of all turns ``before`` it.
    """
    own = [F.xxhash64("place", "hash1", "hash2"), F.xxhash64("hash2", "hash1", "place")]
    turns = turns.withColumns(
        {f"own{i}": F.when(F.col("place") > 0, x).otherwise(0) for i, x in enumerate(own, 1)}
        | {"block": F.floor(F.col("place") / BLOCK), "bytes": F.when(F.col("place") > 0, F.col("bytes")).otherwise(0)}
    )
    blocks = turns.groupBy("conv_id", "block").agg(
        F.bit_xor("own1").alias("own1"), F.bit_xor("own2").alias("own2"), F.sum("bytes").alias("bytes")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv_id",
        "block",
        *(F.coalesce(F.bit_xor(f"own{i}").over(earlier), F.lit(0)).alias(f"base{i}") for i in (1, 2)),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    keys = {f"key{i}": F.bit_xor(f"own{i}").over(so_far) for i in (1, 2)} | {"within": F.sum("bytes").over(so_far)}
    xor = lambda a, b: F.col(a).bitwiseXOR(F.col(b))
    return (
        turns.withColumns(keys)
        .join(blocks, ["conv_id", "block"])
        .withColumns({f"key{i}": xor(f"key{i}", f"base{i}") for i in (1, 2)})
        .select(
            "conv_id",
            "n_turns",
            F.col("place").alias("depth"),
            *KEY,
            *(F.when(F.col("place") > 0, xor(f"key{i}", f"own{i}")).alias(f"parent{i}") for i in (1, 2)),
            "bytes",
            (F.col("base") + F.col("within") - F.col("bytes")).alias("before"),
        )
    )


def listed_digests(ends: DataFrame) -> DataFrame:
    """``conv_id`` and ``ends_sha256``: SHA-256 of the ascending, comma-joined ``member`` ids of each ``conv_id``.

    Ids are joined in bounded pieces first; the pieces of one list then stream through the digest.
    """
    pieces = ends.groupBy("conv_id", F.shiftright("member", LIST_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conv_id, ids in zip(batch["conv_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if conv_id == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = conv_id, sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict(
                {"conv_id": pa.array([i for i, _ in done], pa.int64()), "ends_sha256": pa.array([x for _, x in done], pa.string())}
            )
        if state:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "ends_sha256": [state.hexdigest()]})

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "ids")
    return ordered.mapInArrow(digest, "conv_id bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie over the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``n_turns`` of the conversation, ``place``, ``hash1``, ``hash2`` and
    ``bytes`` of each turn, and a row with place 0 for each conversation. A node has the smallest
    ``conv_id`` that begins with it, its ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, the
    leaves (``n_leaves``) at or below it, ``saved_tokens``, the bytes at or below it that need not be
    repeated, and ``ends_sha256`` over the conversations that end there.
    """
    prefixes = stored(conversation_prefixes(turns), "prefixes")
    whole = prefixes.where("depth = n_turns").select(*KEY, "n_turns", F.col("conv_id").alias("member"))
    sequences = whole.groupBy(*KEY, "n_turns").agg(F.min("member").alias("conv_id"), F.count("*").alias("weight"))
    sequences = stored(sequences, "sequences")

    weighted = prefixes.join(sequences.select("conv_id", "weight"), "conv_id")
    nodes = weighted.groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.max("n_turns").alias("longest"),
        *(F.first(name).alias(name) for name in ("parent1", "parent2", "before")),
    )
    nodes = stored(nodes, "nodes")

    # A sequence ends in a leaf unless it is a proper prefix of another.
    inner = nodes.where("longest > depth").select(*KEY, F.col("depth").alias("n_turns"))
    leaves = sequences.join(inner, [*KEY, "n_turns"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each node belongs to the sequence with its smallest conv_id; a sequence's own nodes are its last
    # ones, if any. So the bytes of all nodes below one are summed along sequences, each node once.
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"))
    sizes = prefixes.where("depth = n_turns").select("conv_id", (F.col("before") + F.col("bytes")).alias("total"))
    traits = sizes.join(own, "conv_id", "left").join(leaves, "conv_id", "left")
    repeated = F.col("weight") * (F.col("total") - F.col("before"))
    once = F.when(F.col("shared").isNull(), 0).otherwise(F.col("total") - F.greatest("before", "shared"))
    below = (
        weighted.select("conv_id", "depth", *KEY, "before", "weight")
        .join(traits, "conv_id")
        .groupBy("depth", *KEY)
        .agg(F.count("leaf").alias("n_leaves"), F.sum(repeated - once).alias("saved_tokens"))
    )

    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2")
    )
    children = children.agg(F.count("*").alias("n_children"))
    # All first turns have the root as parent, the smallest id of all; it needs no join.
    root = nodes.where("depth = 0").select(F.col("conv_id").alias("root"))
    parents = nodes.where("longest > depth and depth > 0").select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key1").alias("parent1"),
        F.col("key2").alias("parent2"),
        F.col("conv_id").alias("parent"),
    )
    ends = listed_digests(whole.join(sequences, [*KEY, "n_turns"]).select("conv_id", "member"))
    ends = sequences.join(ends, "conv_id").select(*KEY, F.col("n_turns").alias("depth"), "ends_sha256")
    parent = F.when(F.col("depth") == 1, F.col("root")).otherwise(F.col("parent"))
    return (
        nodes.join(below, ["depth", *KEY])
        .join(children, ["depth", *KEY], "left")
        .join(ends, ["depth", *KEY], "left")
        .join(parents, ["depth", "parent1", "parent2"], "left")
        .join(F.broadcast(root))
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            parent.alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def with_openings(turns: DataFrame, opener: Column, length: Column) -> DataFrame:
    """Conversations whose first turns come from another one, as branches of a shared opening.

    ``turns`` are those of :func:`numbered_turns`. Each conversation begins with the first
    ``length`` turns of conversation ``opener`` (all if it has fewer, none if there is no such
    conversation) and goes on with its own turns after its first ``length``. Both are columns
    over ``conv_id``. The result suits :func:`prefix_trie`.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("n_own"))
    plan = sizes.withColumns({"opener": opener, "length": length.cast("bigint")})
    openers = sizes.select(F.col("conv_id").alias("opener"), F.col("n_own").alias("n_opener"))
    plan = plan.join(openers, "opener", "left")
    opened = F.least("length", F.coalesce("n_opener", F.lit(0)))
    plan = plan.withColumn("opened", opened)
    plan = plan.withColumn("n_turns", F.col("opened") + F.greatest(F.col("n_own") - F.col("length"), F.lit(0)))
    plan = stored(plan.select("conv_id", "opener", "length", "opened", "n_turns"), "openings")

    content = ["hash1", "hash2", "bytes"]
    first = turns.join(plan.agg(F.max("length").alias("longest")).hint("broadcast")).where("place <= longest")
    first = first.select(F.col("conv_id").alias("opener"), "place", *content)
    taken = plan.drop("length").join(first, "opener").where("place <= opened")
    own = turns.join(plan, "conv_id").where("place > length")
    own = own.withColumn("place", F.col("place") - F.col("length") + F.col("opened"))
    top = plan.select("conv_id", "n_turns", F.lit(0).cast("bigint").alias("place"), *(F.lit(0).cast("bigint").alias(c) for c in content))
    columns = ["conv_id", "n_turns", "place", *content]
    return taken.select(columns).union(own.select(columns)).union(top)
