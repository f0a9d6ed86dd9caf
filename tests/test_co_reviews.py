"""Product sets and reviewer rings against plain searches, over reviews made up for the test."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from revlens.operators import co_reviews

SCHEMA = "author_id string, product_id string, submission_time date"


@pytest.fixture(scope="module")
def reviews():
    """Fans of the same products, a bestseller, someone who reviews everything, and unusable rows."""
    rng = random.Random(11)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(60))
    rows = []
    for person in range(150):
        group = person % 10
        liked = [f"p{group}{i}" for i in range(5)] if group < 4 else [f"p{rng.randrange(10)}{rng.randrange(5)}" for _ in range(4)]
        rows += [(f"a{person}", product, day()) for product in liked if rng.random() < 0.8]
        rows += [(f"a{person}", "best", day())] * rng.randrange(3)
    rows += [("all", f"p{i}{j}", day()) for i in range(10) for j in range(5)]
    return rows + [(None, "best", day()), ("a1", None, day()), ("a1", "p55", None), ("a2", "unlisted", day())]


@pytest.fixture(scope="module")
def catalogue(spark, reviews):
    ids = {p for _, p, _ in reviews} - {"unlisted"}
    return spark.createDataFrame([(p,) for p in ids] * 2, "product_id string")


def listed(reviews):
    return [r for r in reviews if r[0] and r[1] and r[1] != "unlisted"]


def test_products_reviewed_together(spark, catalogue, reviews):
    baskets = defaultdict(set)
    for author, product, _ in listed(reviews):
        baskets[author].add(product)
    count = lambda items: sum(set(items) <= basket for basket in baskets.values())
    products = sorted({p for basket in baskets.values() for p in basket})
    expected, sets = {}, [(p,) for p in products if count([p]) >= 9]
    while sets:  # larger sets grow from frequent ones
        sets = [(*s, p) for s in sets for p in products if p > s[-1] and count((*s, p)) >= 9]
        for items in sets:
            for consequent in items:
                rest = tuple(p for p in items if p != consequent)
                confidence = count(items) / count(rest)
                expected[rest, consequent] = (count(items), confidence, confidence / (count([consequent]) / len(baskets)))
    table = spark.createDataFrame(reviews, SCHEMA)
    found = co_reviews.products_reviewed_together(catalogue, table, min_reviewers=9).collect()
    assert max(len(rest) for rest, _ in expected) > 1
    assert len(found) == len(expected)
    assert {(tuple(r.antecedent), r.consequent): pytest.approx(tuple(r)[2:]) for r in found} == expected
    assert co_reviews.products_reviewed_together(catalogue, table.limit(0)).count() == 0


def plain_rings(reviews, min_products=3, max_days=7):
    visits = defaultdict(lambda: defaultdict(list))
    for author, product, day in listed(reviews):
        if day:
            visits[author][product].append(day)
    near = lambda x, y: any(abs((a - b).days) <= max_days for a in x for b in y)
    links = defaultdict(set)
    for a, b in itertools.combinations(visits, 2):
        if sum(near(visits[a][p], visits[b][p]) for p in visits[a].keys() & visits[b].keys()) >= min_products:
            links[a].add(b)
            links[b].add(a)
    while few := {a for a in links if len(links[a]) < 2}:
        links = {a: others - few for a, others in links.items() if a not in few}
    out = {}
    for a in links:
        ring, new = set(), {a}
        while new:
            ring |= new
            new = {c for b in new for c in links[b]} - ring
        out[a] = (min(ring), len(links[a]), len(ring))
    return out


def test_reviewer_rings(spark, catalogue, reviews):
    found = co_reviews.reviewer_rings(catalogue, spark.createDataFrame(reviews, SCHEMA)).collect()
    expected = plain_rings(reviews)
    assert len(expected) > 5
    assert {r.author_id: tuple(r)[1:] for r in found} == expected


def test_chains_fall_apart_and_long_circles_stay(spark):
    name = lambda i: f"n{i:03d}"
    circle = [(name(i), name((i + 1) % 40)) for i in range(40)]
    chain = [(name(39 + i), name(40 + i)) for i in range(12)]
    other = [("x", "y"), ("y", "z"), ("x", "z")]
    links = spark.createDataFrame([tuple(sorted(x)) for x in circle + chain + other], "a string, b string")
    left = co_reviews.well_linked(links, 2)
    assert left.count() == 43
    groups = {r.a: r.group for r in co_reviews.connected_groups(left).collect()}
    assert groups == {name(i): "n000" for i in range(40)} | dict.fromkeys("xyz", "x")


def test_pairs_are_compared_by_few_products(spark, monkeypatch):
    """One person reviewed 200 products, on each with someone else; only two are linked by three products."""
    day = lambda i: 19000 + 20 * i
    rows = [("all", f"p{i:03d}", day(i)) for i in range(200)] + [(f"a{i:03d}", f"p{i:03d}", day(i) + 7) for i in range(200)]
    rows += [("a000", f"p{i:03d}", day(i) - 7) for i in (1, 2)] + [("a003", f"p{i:03d}", day(i) + 8) for i in (4, 5)]
    compared = []
    of_either = co_reviews.products_of_either
    monkeypatch.setattr(co_reviews, "products_of_either", lambda *args: compared.append(of_either(*args)) or compared[-1])
    visits = spark.createDataFrame(rows, "author_id string, product_id string, day int")
    assert [tuple(r) for r in co_reviews.reviewer_links(visits, 3, 7).collect()] == [("a000", "all")]
    most = compared[0].groupBy("a", "b").count().agg({"count": "max"}).first()[0]
    assert most <= 4
