"""Alerts for products whose newest ratings fall well below their usual level.

A change of a product is *low* when the mean of its latest ratings is at least ``drop``
stars below the mean of all ratings before those. The first low change opens an alert.
The next change that isn't low closes it, or the clock does when the product stays
silent for ``silent_days`` days.

Changes count in the order of their delivery time and id, however late they come.
A product's history is cut into hours, and each hour gets what it needs of the hours
before it, so no task holds all changes of a product that many people rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import parse_rating

RECENT = 5
USUAL = 5
DROP = 1.0
SILENT_DAYS = 14


def rated_changes(feed: DataFrame) -> DataFrame:
    """Every change with its product and, if it counts, its ``rating``: that of an upsert, from 1 to 5 stars."""
    rating = parse_rating("rating")
    counts = (F.col("op") == "upsert") & F.col("product_id").isNotNull() & rating.between(1, 5)
    return feed.select("change_id", "product_id", "delivered_at", F.when(counts, rating).alias("rating"))


def _with_history(rated: DataFrame, recent: int) -> DataFrame:
    """Each change with ``n`` and ``total`` of the ratings so far, and the ``latest`` ones, newest first.

    ``latest`` holds one rating more than ``recent``. ``last_at`` is the time of the product's last change.
    """
    hour = F.struct(F.to_date("delivered_at").alias("day"), F.hour("delivered_at").alias("hour"))
    in_hour = Window.partitionBy("product_id", "hour").orderBy("delivered_at", "change_id")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    newest = lambda x: F.slice(F.reverse(x), 1, recent + 1)
    rows = rated.withColumn("hour", hour).select(
        "*",
        F.count("*").over(so_far).alias("n"),
        F.sum("rating").over(so_far).alias("total"),
        F.collect_list(F.struct("delivered_at", "rating")).over(in_hour.rowsBetween(-recent, 0)).alias("latest"),
    )
    hours = rows.groupBy("product_id", "hour").agg(
        F.max("n").alias("n"),
        F.sum("rating").alias("total"),
        F.max_by("latest", F.struct("delivered_at", "change_id")).alias("latest"),
        F.max("delivered_at").alias("last_at"),
    )
    by_hour = Window.partitionBy("product_id").orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "product_id",
        "hour",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("total_before"),
        F.flatten(F.collect_list("latest").over(by_hour.rowsBetween(-recent - 1, -1))).alias("latest_before"),
        F.max("last_at").over(Window.partitionBy("product_id")).alias("last_at"),
    )
    return rows.join(carried, ["product_id", "hour"]).select(
        "change_id",
        "product_id",
        "delivered_at",
        (F.col("n") + F.col("n_before")).alias("n"),
        (F.col("total") + F.col("total_before")).alias("total"),
        newest(F.concat("latest_before", "latest")).alias("latest"),
        "last_at",
    )


def rating_drop_alerts(
    changes: DataFrame, recent: int = RECENT, usual: int = USUAL, drop: float = DROP, silent_days: int = SILENT_DAYS
) -> DataFrame:
    """One row per alert: the change that opened it, both means at that time, and when it closed.

    ``changes`` are those of :func:`rated_changes`, each once. Changes without a rating only
    move the clock: ``closed_at`` is null for alerts still open at the latest delivery.
    At least ``usual`` ratings must lie before the ``recent`` ones.
    """
    history = _with_history(changes.where("rating is not null"), recent)
    silence = F.make_dt_interval(days=F.lit(silent_days))

    def level(skipped: int) -> tuple[Column, Column, Column]:
        """Mean of the recent and of the older ratings, and whether they are low, ``skipped`` changes ago."""
        add = lambda x: F.aggregate(x["rating"], F.lit(0.0), lambda a, b: a + b)
        late = add(F.slice("latest", skipped + 1, recent))
        n = F.col("n") - skipped - recent
        older = F.col("total") - add(F.slice("latest", 1, skipped)) - late if skipped else F.col("total") - late
        # Compared without dividing, which would round.
        low = (n >= usual) & (late * n <= recent * (older - drop * n))
        return late / recent, F.when(n > 0, older / n), low

    recent_rating, usual_rating, low = level(0)
    was_low = level(1)[2]
    silent_at = F.get("latest", F.lit(1))["delivered_at"] + silence
    still_open = was_low & (F.col("delivered_at") < silent_at)
    events = history.select(
        "change_id",
        "product_id",
        "delivered_at",
        "last_at",
        recent_rating.alias("recent_rating"),
        usual_rating.alias("usual_rating"),
        (low & ~F.coalesce(still_open, F.lit(False))).alias("opens"),
        F.when(was_low & ~(low & still_open), F.least("delivered_at", silent_at)).alias("closes_at"),
    ).where("opens or closes_at is not null")
    # While an alert is open, the product's next event is the one that closes it.
    next_close = F.lead("closes_at").over(Window.partitionBy("product_id").orderBy("delivered_at", "change_id"))
    silent_since = F.col("last_at") + silence
    now = changes.select(F.max("delivered_at")).scalar()
    return (
        events.withColumn("closed_at", F.coalesce(next_close, F.when(silent_since <= now, silent_since)))
        .where("opens")
        .select(
            "change_id", "product_id", F.col("delivered_at").alias("opened_at"), "closed_at", "recent_rating", "usual_rating"
        )
    )
