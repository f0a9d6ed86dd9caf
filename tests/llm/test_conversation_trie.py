"""The conversation trie against a plain one in memory, over chat turns made up for the test."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlens.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie over ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}

    def below(node):
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, saved[node] + sum(p[1] for p in parts)

    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *below(n), sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, m in members.items()
    )


def found(nodes):
    return sorted(tuple(-1 if x is None else x for x in row) for row in nodes.collect())


@pytest.fixture(scope="module")
def chats():
    """Few different turns, so that much is shared; exact copies; one long chat; ids of both signs."""
    rng = random.Random(1)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hello", "é\n", "", None, "bye"]))
    chats = {c: [say() for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))] for c in range(-7, 60)}
    chats |= {100_000 + c: chats[3] for c in range(30)}
    return chats | {999: [say() for _ in range(300)], 1004: [say() for _ in range(12)]}


def rebuilt(chats):
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()}
    out = {}
    for c, turns in clean.items():
        h = zlib.crc32(str(c).encode()) % 9
        opener = c - (c % 5 if c >= 0 else -(-c % 5))
        out[c] = clean.get(opener, [])[:h] + turns[h:]
    return out


@pytest.mark.parametrize("block", [4096, 3])  # 3: even short chats are worked out in several blocks
def test_trie_equals_plain_one(spark, chats, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "LIST_BITS", 3 if block == 3 else 16)
    rows = [(c, t if t else None, *turn, "a column of its own") for c, turns in chats.items() for t, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    conv_id = F.col("conv_id")
    turns = trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(6))
    opened = trie.with_openings(turns, conv_id - conv_id % 5, F.crc32(conv_id.cast("string").cast("binary")) % 9)
    assert found(trie.prefix_trie(opened)) == plain_trie(rebuilt(chats))


def test_turns_with_equal_numbers_and_repeats(spark):
    rows = [(1, 5, "b", "x"), (1, 5, "a", "y"), (1, 5, "a", "x"), (1, 5, "a", "x"), (1, None, "z", None), (None, 1, "a", "x")]
    turns = trie.numbered_turns(spark.createDataFrame([(*r, "") for r in rows], SCHEMA))
    content = {(r or "", t or ""): i for i, (r, t) in enumerate([("z", None), ("a", "x"), ("a", "y"), ("b", "x")])}
    named = spark.createDataFrame([(r, t, i) for (r, t), i in content.items()], "role string, text string, i int")
    named = named.select("i", F.xxhash64("role", "text").alias("hash1"))
    assert [r.i for r in turns.join(named, "hash1").orderBy("place").collect()] == [0, 1, 1, 2, 3]


def test_no_conversations(spark):
    turns = trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(trie.with_openings(turns, F.col("conv_id"), F.lit(0))).count() == 0
