"""Shifts of the rating level, against a search through all splits."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from revlens.operators import timelines


def cheapest_split(days, penalty):
    """Start indexes of the periods in the best of all splits of ``days``, each a list of ratings."""

    def cost(period):
        ratings = [x for day in period for x in day]
        mean = sum(ratings) / len(ratings)
        return sum((x - mean) ** 2 for x in ratings) + penalty

    found = []
    for size in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), size):
            starts = [0, *cuts]
            total = sum(cost(days[a:b]) for a, b in zip(starts, [*cuts, len(days)], strict=True))
            found.append((round(total, 5), len(starts), starts[::-1], starts))
    return min(found)[-1]


@pytest.mark.parametrize("penalty", [0.5, 2.0, 15.0])
def test_periods_are_the_cheapest(penalty):
    rng = random.Random(7)
    for _ in range(60):
        days = [[rng.choice([1, 2, 4.5, 5]) for _ in range(rng.choice([1, 1, 3]))] for _ in range(rng.randrange(1, 10))]
        sums = [np.array([sum(x**power for x in day) for day in days], float) for power in (0, 1, 2)]
        numbers = timelines.best_periods(*sums, penalty).tolist()
        starts = [i for i, x in enumerate(numbers) if i == 0 or x != numbers[i - 1]]
        assert starts == cheapest_split(days, penalty)
        assert numbers[0] == 1 and numbers[-1] == len(starts)


def test_shift_of_a_product(spark):
    day = lambda i: dt.date(2023, 1, 1) + dt.timedelta(i)
    rows = [("p", day(i), 5.0 if i < 30 else 2.0) for i in range(60)] + [("q", day(0), 3.0), ("p", day(3), None)]
    rows += [("p", None, 1.0), ("unknown", day(1), 1.0), ("p", day(4), 9.0), (None, day(4), 4.0)]
    reviews = spark.createDataFrame(rows, "product_id string, submission_time date, rating double")
    catalogue = spark.createDataFrame([("p",), ("p",), ("q",), (None,)], "product_id string")
    found = sorted(map(tuple, timelines.rating_shift_points(catalogue, reviews).collect()))
    assert found == [
        ("p", 1, day(0), day(29), 30, 5.0, None),
        ("p", 2, day(30), day(59), 30, 2.0, -3.0),
        ("q", 1, day(0), day(0), 1, 3.0, None),
    ]
