"""Fair ratings against the exact least-squares solution, over reviews made up for the test."""

import random

import numpy as np
import pytest

from revlens.operators.fair_ratings import fair_product_ratings

SCHEMA = "product_id string, author_id string, rating double"


def exact(rows, penalty=5.0):
    mean = np.mean([r for *_, r in rows])
    names = sorted({("p", p) for p, *_ in rows} | {("a", a) for _, a, _ in rows if a})
    column = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for i, (product, author, _) in enumerate(rows):
        design[i, column["p", product]] = 1
        if author:
            design[i, column["a", author]] = 1
    left = np.array([r for *_, r in rows]) - mean
    effects = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ left)
    return {name: mean + effects[i] for (kind, name), i in column.items() if kind == "p"}


def test_fair_ratings(spark):
    rng = random.Random(3)
    harsh = {f"a{i}": rng.choice([-1.5, 0, 0.5]) for i in range(12)}
    rows = []
    for _ in range(900):
        product, author = f"p{int(rng.paretovariate(0.7)) % 30}", rng.choice([*harsh, None])
        rows.append((product, author, min(5.0, max(1.0, 4 + harsh.get(author, 0) + rng.choice([-1.0, 0.0, 1.0])))))
    catalogue = spark.createDataFrame([(p,) for p in {p for p, *_ in rows}] * 2, "product_id string")
    unusable = [("p1", "a1", None), ("unlisted", "a1", 1.0), (None, "a2", 1.0)]
    found = {r.product_id: r for r in fair_product_ratings(catalogue, spark.createDataFrame(rows + unusable, SCHEMA)).collect()}
    expected = exact(rows)
    assert {p: r.fair_rating for p, r in found.items()} == pytest.approx(expected, rel=0.0005)
    assert sum(r.reviews for r in found.values()) == len(rows)
    assert fair_product_ratings(catalogue, spark.createDataFrame([], SCHEMA)).count() == 0
