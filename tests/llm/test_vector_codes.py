"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import pytest

from revlens.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by id, and the codebooks."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[assign(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    found = {i: [assign(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors():
    """Clusters, repeated vectors, coarse values with many ties, and vectors that can't be used."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(32)] for _ in range(9)]
    rows = [(i, [rng.gauss(x, 0.05) for x in rng.choice(centres)]) for i in range(0, 1200, 3)]
    rows += [(i, [rng.randrange(-2, 3) / 4096 for _ in range(32)]) for i in range(1, 600, 3)]
    rows += [(2000 + i, rows[0][1]) for i in range(20)]
    bad = [None, [], [None] * 32, [math.nan] + [0.0] * 31, [0.0] * 31 + [-math.inf]]
    return [(i, v and [None if x is None else float(f"{x:.3g}") for x in v]) for i, v in rows], list(enumerate(bad, -5))


def test_codes_equal_plain_comparison(spark, vectors):
    import numpy as np

    good, bad = vectors
    good = [(i, [float(np.float32(x)) for x in v]) for i, v in good]
    rows = [(i, v, i % 3 or None, "a column of its own") for i, v in good + [b for b in bad if b[1] != []]]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, expected_books = plain_codes(good)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.entries.tolist() == expected_books


def test_short_and_missing_vectors(spark):
    rows = [(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0, 0.0], 1, ""), (2, [1.0, 2.0, 0.0], 1, ""), (3, [1e30], None, ""), (4, [], None, "")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.entries.shape == (8, 4, 1)
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == [(1, 0), (2, 0), (2, 0), (4, 0)]
    for empty in ([], [(1, None, 1, "")]):
        codes, books = vector_codes.compress_vectors(spark.createDataFrame(empty, SCHEMA))
        assert (codes.count(), books) == (0, None)
        assert codes.columns == ["vec_id", "label", "code", "error"]
