"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it. Fingerprints are compared exactly, with exclusive-or and bit counts over
whole tiles of them. Two fingerprints that differ in at most ``radius`` bits agree
in at least two of ``radius + 2`` bit blocks, so tiles are formed within each value of
each two blocks. With a radius of 3 a value has 25 or 26 bits, so billions of different
fingerprints still meet few others by chance. A value shared by many fingerprints is
cut into several tiles by bit count; pairs of tiles whose counts differ by more than
the radius are skipped, and the others are spread over tasks.

Equal fingerprints are compared once, so copies cost nothing further. A null or
empty text has the fingerprint 0 and is linked like any other. Texts of any length are
read whole. Every row gets a result; different texts under one ``doc_id`` may join their
groups, as groups are named by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.links import components
from revlens.llm.store import stored

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 2048
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; A-Z are lower-cased, fewer words than a shingle make one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if count > 1 else [words]
    shingles = map(b" ".join, runs)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, fingerprint bigint")


def compare_tile(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (two index arrays) that join the same groups as all pairs within ``radius`` bits would.

    Each group is linked to its first member, so there are fewer links than members.
    """
    firsts, members = [], []
    left = np.arange(len(prints))
    while len(left) > 1:
        first, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            for part in np.array_split(reached, len(reached) // 256 + 1):
                near |= (np.bitwise_count(prints[part][:, None] ^ prints[left]) <= radius).any(axis=0)
            reached, left = left[near], left[~near]
            firsts.append(np.full(len(reached), first))
            members.append(reached)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(firsts or empty), np.concatenate(members or empty)


def _compare_tiles(radius: int):
    def linked(tile: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        """Links within each run of rows of the same tile."""
        edges = np.flatnonzero(np.diff(tile, prepend=~tile[:1], append=~tile[-1:]))
        pairs = [(nodes[:0], nodes[:0])]
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                firsts, members = compare_tile(prints[a:b], radius)
                pairs.append((nodes[a:b][firsts], nodes[a:b][members]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs, strict=True)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("tile", "fingerprint", "node")]
            rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)] if rest else rows
            if not len(rows[0]):
                continue
            end = int(np.searchsorted(rows[0], rows[0][-1]))  # the last tile may go on in the next batch
            if end:
                yield linked(rows[0][:end], rows[1][:end].view(np.uint64), rows[2][:end])
            rest = [x[end:] for x in rows]
        if rest:
            yield linked(rest[0], rest[1].view(np.uint64), rest[2])

    return compare


def block_masks(radius: int) -> list[int]:
    """Bit masks (signed) of each two of ``radius + 2`` blocks; close fingerprints agree under at least one."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def close_links(nodes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes`` has one row per different fingerprint: ``node`` and ``fingerprint``.
    The links join the same groups as all such pairs would.
    """
    values = [F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")) for mask in block_masks(radius)]
    keyed = nodes.select("node", "fingerprint", F.posexplode(F.array(*values)).alias("blocks", "value"))
    crowded = keyed.groupBy("blocks", "value").count().where(F.col("count") > tile)
    parts = F.ceil(F.col("count") / tile).cast("int")
    ones = F.bit_count("fingerprint")
    own = ones * parts + F.pmod(F.xxhash64("fingerprint"), parts)
    others = F.sequence(F.greatest(ones - radius, F.lit(0)) * parts, (F.least(ones + radius, F.lit(64)) + 1) * parts - 1)
    pairs = F.transform(others, lambda x: F.struct(F.least(x, own).alias("a"), F.greatest(x, own).alias("b")))
    alone = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")))
    return (
        keyed.join(crowded, ["blocks", "value"], "left")
        .withColumn("pair", F.explode(F.when(F.col("count").isNull(), alone).otherwise(pairs)))
        .select("node", "fingerprint", F.xxhash64("blocks", "value", "pair").alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(_compare_tiles(radius), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    groups = components(close_links(nodes, radius))
    groups = stored(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "groups",
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` but those near-duplicate to a document with a smaller ``doc_id`` in their group."""
    repeats = near_duplicates(docs, shingle_words, radius).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
