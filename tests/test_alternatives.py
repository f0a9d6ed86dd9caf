"""Cheaper alternatives against a comparison of all pairs, over products made up for the test."""

import random

from revlens.operators.alternatives import cheaper_alternatives, meeting_keys

SCHEMA = "product_id string, price_usd double, primary_category string, ingredients string"


def made_up_products():
    rng = random.Random(5)
    rows = []
    for family in range(12):
        formula = ["Water", "Glycerin", *(f"Extract {family}{i}" for i in range(rng.randrange(1, 14)))]
        for _ in range(12):
            own = [x for x in formula if rng.random() < 0.95] + [f"Scent {rng.randrange(40)}"] * (rng.random() < 0.4)
            rng.shuffle(own)
            rows.append((f"p{len(rows):03d}", float(rng.randrange(5, 25)), rng.choice(["Skincare", "Makeup"]), ", ".join(own)))
    rows += [("same1", 9.0, "Makeup", "Wax, Oil."), ("same2", 9.0, "Makeup", "oil, WAX, wax"), ("dear", 10.0, "Makeup", "-Oil -Wax")]
    return rows + [("none", 90.0, "Makeup", None), ("blank", 90.0, "Makeup", " , "), ("free", None, "Makeup", "Oil, Wax"), ("lost", 90.0, None, "Oil, Wax")]


def plain_alternatives(rows, least=0.8):
    names = lambda text: {x.strip(" .").lower() for x in (text or "").replace(" -", ", ").lstrip("-").split(", ")} - {"", ","}
    usable = [(i, p, c, names(text)) for i, p, c, text in rows if p is not None and c is not None and names(text)]
    out = {}
    for i, price, category, items in usable:
        found = [
            (-len(items & other) / len(items | other), p, j)
            for j, p, c, other in usable
            if c == category and p < price and len(items & other) / len(items | other) >= least
        ]
        if found:
            unlike, p, j = min(found)
            out[i] = (j, -unlike, price, p)
    return out


def test_cheaper_alternatives(spark):
    rows = made_up_products()
    found = cheaper_alternatives(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_alternatives(rows)
    assert expected["dear"][0] == "same1" and len(expected) > 60
    assert {likeness < 1 for _, likeness, *_ in expected.values()} == {True, False}
    assert {r.product_id: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)
    assert cheaper_alternatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_sets_meet_when_all_are_mixed_from_the_same_ingredients(spark):
    rng = random.Random(6)
    rows = [(f"s{i:04d}", "Makeup", rng.sample([f"item {j}" for j in range(30)], rng.randrange(10, 19))) for i in range(2000)]
    keys = meeting_keys(spark.createDataFrame(rows, "set_id string, category string, items array<string>"), 0.8)
    met = sum(r["count"] * (r["count"] - 1) // 2 for r in keys.groupBy("apart", "key").count().collect())
    assert met < len(rows) ** 2 // 2 / 20
