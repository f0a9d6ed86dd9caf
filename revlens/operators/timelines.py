"""What happened to each product over time: known prices, bursts of reviews, shifts of the rating level.

All of these first reduce the reviews to one row per product and day. A product's timeline
then has no more rows than there are days, however many reviews it gets, so a product that
holds a large share of all reviews never crowds a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import matched_reviews

DAY = ["product_id", "submission_time"]


def price_at_review(reviews: DataFrame) -> DataFrame:
    """The product's last price known before each dated review, since when, and the change from it.

    A price is known from the product's latest earlier day with a priced review; of
    several on that day, the one with the highest id counts.
    """
    dated = reviews.where("product_id is not null and submission_time is not null")
    priced = F.when(F.col("price_usd").isNotNull(), F.struct("review_id", "price_usd"))
    days = dated.groupBy(*DAY).agg(F.max(priced).alias("last"))
    known = F.when(F.col("last").isNotNull(), F.struct("submission_time", "last.price_usd"))
    earlier = Window.partitionBy("product_id").orderBy("submission_time").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*DAY, F.last(known, ignorenulls=True).over(earlier).alias("known"))
    return dated.join(days, DAY).select(
        "review_id",
        *DAY,
        "price_usd",
        F.col("known.price_usd").alias("known_price"),
        F.col("known.submission_time").alias("known_since"),
        (F.col("price_usd") - F.col("known.price_usd")).alias("price_change"),
    )


def review_bursts(
    catalogue: DataFrame,
    reviews: DataFrame,
    recent_days: int = 7,
    usual_weeks: int = 12,
    min_reviews: int = 5,
    times_usual: int = 3,
    max_gap: int = 7,
) -> DataFrame:
    """Periods in which a catalogue product got far more reviews than usual.

    A day is busy if the ``recent_days`` ending with it brought at least ``min_reviews``, and
    more than ``times_usual`` times the mean of the ``usual_weeks`` spans of that length before them.
    Busy days at most ``max_gap`` days apart form one burst, which includes all reviews between them.
    """
    days = (
        matched_reviews(catalogue, reviews)
        .where("submission_time is not null")
        .groupBy(*DAY)
        .agg(F.count("*").alias("n"), F.sum("rating").alias("ratings"), F.count("rating").alias("rated"))
        .withColumn("day", F.unix_date("submission_time"))
    )
    by_day = Window.partitionBy("product_id").orderBy("day")
    recent = F.sum("n").over(by_day.rangeBetween(1 - recent_days, 0))
    before = F.sum("n").over(by_day.rangeBetween(1 - recent_days * (usual_weeks + 1), -recent_days))
    days = days.withColumns({"recent": recent, "before": F.coalesce(before, F.lit(0))})
    busy = (F.col("recent") >= min_reviews) & (F.col("recent") * usual_weeks > F.col("before") * times_usual)
    days = days.withColumn("busy", F.when(busy, F.col("day")))

    past = by_day.rowsBetween(Window.unboundedPreceding, -1)
    last_busy = F.last("busy", ignorenulls=True)
    opens = F.col("busy").isNotNull() & (F.col("busy") - F.coalesce(last_busy.over(past), F.col("busy") - max_gap - 1) > max_gap)
    next_busy = F.first("busy", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"opens": opens.cast("int"), "from": last_busy.over(so_far), "to": next_busy})
    return (
        days.withColumn("burst", F.sum("opens").over(so_far))
        .where(F.col("to") - F.col("from") <= max_gap)
        .groupBy("product_id", "burst")
        .agg(
            F.min("submission_time").alias("burst_start"),
            F.max("submission_time").alias("burst_end"),
            F.sum("n").alias("reviews"),
            F.try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
            F.max(F.when(F.col("busy").isNotNull(), F.col("recent"))).alias("peak"),
        )
        .drop("burst")
    )


#: Total costs closer than this are equal.
SAME_COST = 1e-6


def best_periods(counts: np.ndarray, totals: np.ndarray, squares: np.ndarray, penalty: float) -> np.ndarray:
    """The number, from 1, of each day's period in the cheapest split of a timeline.

    Takes the count, sum and sum of squares of each day's ratings. A period costs the squared
    differences from its mean, plus ``penalty``. Of equally cheap splits, the one with fewer
    periods wins, then the one whose last period starts earliest, then the period before it.
    """
    # With long doubles, sums over billions of ratings stay exact enough to compare costs.
    n, total, square = (np.concatenate([[0], np.cumsum(x, dtype=np.longdouble)]) for x in (counts, totals, squares))
    cost, periods, start = np.zeros(len(n), np.longdouble), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        costs = cost[:end] + spread + penalty
        cheapest = np.flatnonzero(costs < costs.min() + SAME_COST)
        start[end] = cheapest[periods[cheapest].argmin()]
        cost[end], periods[end] = costs[start[end]], periods[start[end]] + 1
    number, end = np.empty(len(counts), np.int32), len(counts)
    while end:
        number[start[end] : end] = periods[end]
        end = start[end]
    return number


def rating_shift_points(catalogue: DataFrame, given: DataFrame, penalty: float = 15.0) -> DataFrame:
    """The periods between which the level of a catalogue product's ratings changed for good.

    ``given`` are clean reviews whose missing ratings stayed null; ratings outside 1 to 5 don't
    count. A higher ``penalty`` finds fewer and larger shifts.
    """
    days = (
        matched_reviews(catalogue, given)
        .where("submission_time is not null and rating between 1 and 5")
        .groupBy(*DAY)
        .agg(
            F.count("*").cast("double").alias("n"),
            F.sum("rating").alias("total"),
            F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        )
    )

    @F.pandas_udf("array<int>")
    def periods(n: pd.Series, total: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([best_periods(*day, penalty) for day in zip(n, total, squares, strict=True)], dtype=object)

    ordered = F.array_sort(F.collect_list(F.struct("submission_time", "n", "total", "squares")))
    lines = days.groupBy("product_id").agg(ordered.alias("days"))
    lines = lines.withColumn("periods", periods("days.n", "days.total", "days.squares"))
    found = (
        lines.select("product_id", F.explode(F.arrays_zip("days", "periods")).alias("day"))
        .groupBy("product_id", F.col("day.periods").alias("period"))
        .agg(
            F.min("day.days.submission_time").alias("period_start"),
            F.max("day.days.submission_time").alias("period_end"),
            F.sum("day.days.n").cast("bigint").alias("reviews"),
            (F.sum("day.days.total") / F.sum("day.days.n")).alias("avg_rating"),
        )
    )
    before = F.lag("avg_rating").over(Window.partitionBy("product_id").orderBy("period"))
    return found.withColumn("rating_change", F.col("avg_rating") - before)


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the people who first reviewed in a month, how many reviewed again in each later month."""
    dated = reviews.where("author_id is not null and submission_time is not null")
    months = dated.select("author_id", F.trunc("submission_time", "month").alias("month")).distinct()
    first_month = F.min("month").over(Window.partitionBy("author_id"))
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    active = months.withColumn("first_month", first_month).groupBy("first_month", later).agg(F.count("*").alias("active_reviewers"))
    # Everyone is active in their first month, the largest of its counts.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("first_month"))
    return active.select(
        "first_month",
        "months_later",
        cohort_size.alias("cohort_size"),
        "active_reviewers",
        (F.col("active_reviewers") / cohort_size).alias("retention"),
    )
