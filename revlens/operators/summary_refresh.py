"""Keep the product summary current as the review table changes.

The summary's mean rating imputes missing ratings with the global mean of the
valid ones, and that mean moves with every change. So instead of storing
finished means, the job stores per-product counters: reviews, valid ratings
and the sum of valid ratings. Changes adjust only the counters of the products they
touch (new rows added, replaced rows subtracted), and the summary is rebuilt from the
counters, one row per product:

    avg_rating = (valid sum + (reviews - valid) * global mean) / reviews

which equals the mean over imputed ratings.

The same bookkeeping gives :func:`daily_product_changes`, the figures of every product at
the end of each day on which one of its reviews changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import parse_rating
from revlens.operators.joins import product_attributes

COUNTERS = ["n", "n_valid", "sum_valid"]


def rating_counters(rows: DataFrame, *by: str) -> DataFrame:
    """Per product id, and further columns ``by``: reviews, valid ratings and their sum.

    With a column ``sign``, rows count as often as it says, -1 for a row taken away.
    """
    sign = F.col("sign") if "sign" in rows.columns else F.lit(1)
    valid = parse_rating("rating")
    return rows.groupBy(*by, "product_id").agg(
        F.sum(sign).alias("n"),
        F.coalesce(F.sum(F.when(valid.isNotNull(), sign)), F.lit(0)).alias("n_valid"),
        F.coalesce(F.sum(valid * sign), F.lit(0.0)).alias("sum_valid"),
    )


def counter_changes(base: DataFrame, earlier: DataFrame, deliveries: DataFrame) -> DataFrame:
    """By how much each ``day`` of ``deliveries`` changes the counters of each product.

    ``base`` are the reviews as first loaded and ``earlier`` the changes applied before. All
    days are worked out at once: a review's state at the end of a day is its newest change
    so far, so only the changes of one review are put in order.
    """
    state = F.struct("delivered_at", "change_id", "op", "product_id", "rating")
    never = deliveries.select("delivered_at", "change_id", "op").schema
    loaded = base.select("review_id", "product_id", "rating").withColumns(
        {f.name: F.lit("upsert" if f.name == "op" else None).cast(f.dataType) for f in never}
    )
    known = loaded.unionByName(earlier.select(*loaded.columns)).withColumn("day", F.lit(None).cast("date"))
    known = known.join(deliveries.select("review_id").distinct(), "review_id", "left_semi")
    new = deliveries.select(*loaded.columns, F.to_date("delivered_at").alias("day"))
    by_day = known.unionByName(new).groupBy("review_id", "day").agg(F.max(state).alias("state"))
    in_order = Window.partitionBy("review_id").orderBy(F.col("day").asc_nulls_first())
    steps = by_day.withColumn("after", F.max("state").over(in_order)).withColumn("before", F.lag("after").over(in_order))
    signed = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
    )
    rows = steps.where("day is not null").select("day", F.inline(signed)).where("row.op = 'upsert'")
    return rating_counters(rows.select("day", "sign", "row.product_id", "row.rating"), "day")


def add_counters(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """``counters`` after ``changes``; products without reviews are left out."""
    both = counters.unionByName(changes.select(*counters.columns))
    return both.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in COUNTERS]).where(F.col("n") > 0)


def daily_product_changes(catalogue: DataFrame, history: DataFrame) -> DataFrame:
    """For each delivery day, the new figures of every catalogue product whose reviews changed on it.

    ``history`` has every version of each review (see :func:`revlens.operators.changes.review_history`).
    A product whose last review went is marked ``delete``, others ``upsert``. The mean is
    that of the usable ratings given; none is imputed.
    """
    ends = F.array(
        F.struct(F.lit(1).alias("sign"), F.to_date("valid_from").alias("delivery_day"), F.lit(True).alias("happened")),
        F.struct(F.lit(-1).alias("sign"), F.to_date("valid_to").alias("delivery_day"), (~F.col("is_current")).alias("happened")),
    )
    events = history.where("product_id is not null").select("product_id", "rating", F.inline(ends)).where("happened")
    per_day = rating_counters(events, "delivery_day")  # reviews of the first export have no day and come first
    so_far = Window.partitionBy("product_id").orderBy(F.col("delivery_day").asc_nulls_first())
    totals = per_day.select("product_id", "delivery_day", *[F.sum(c).over(so_far).alias(c) for c in COUNTERS])
    names = product_attributes(catalogue, ["product_name", "brand_name"])
    return totals.where("delivery_day is not null").join(names, "product_id").select(
        "delivery_day",
        "product_id",
        F.when(F.col("n") == 0, "delete").otherwise("upsert").alias("action"),
        "product_name",
        "brand_name",
        F.when(F.col("n_valid") > 0, F.col("sum_valid") / F.col("n_valid")).alias("avg_rating"),
        F.col("n").alias("total_reviews"),
    )


def summary_from_counters(catalogue: DataFrame, counters: DataFrame) -> DataFrame:
    """The product summary of catalogue products that have reviews, from per-product counters."""
    totals = counters.select(F.try_divide(F.sum("sum_valid"), F.sum("n_valid").cast("double"))).scalar()
    imputed = F.col("sum_valid") + (F.col("n") - F.col("n_valid")) * totals
    avg = F.when(F.col("n_valid") == F.col("n"), F.col("sum_valid") / F.col("n")).otherwise(imputed / F.col("n"))
    names = product_attributes(catalogue, ["product_name", "brand_name"])
    return names.join(counters.where(F.col("product_id").isNotNull()), "product_id", "inner").select(
        "product_id",
        "product_name",
        "brand_name",
        avg.alias("avg_rating"),
        F.col("n").cast("bigint").alias("total_reviews"),
    )
