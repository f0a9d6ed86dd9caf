"""Approximate distinct counts and quantiles.

These use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), which merge per-task partial states, so their memory stays bounded
however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import product_attributes

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Size of the daily reviewer sketches; their standard error is about 0.8 percent.
REVIEWER_SKETCH_BITS = 14


def approx_distinct_reviewers_by_brand(brands: DataFrame, catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per canonical brand of the reviewed products.

    Reviews are reduced to distinct (product, reviewer) pairs before the brand
    is attached; the sketch then merges per-task states per brand.
    """
    dims = product_attributes(catalogue, ["brand_id"]).where(F.col("brand_id").isNotNull())
    pairs = reviews.select("product_id", "author_id").distinct()
    rows = pairs.join(dims, "product_id", "inner")
    est = rows.groupBy("brand_id").agg(
        F.approx_count_distinct("author_id", DISTINCT_RSD).cast("double").alias("approx_reviewers")
    )
    return est.join(brands.select("brand_id", "brand_name"), "brand_id", "left").select(
        "brand_id", "brand_name", "approx_reviewers"
    )


def approx_price_quantiles_by_category(catalogue: DataFrame) -> DataFrame:
    """Approximate price quartiles per primary category, over distinct priced products."""
    dims = product_attributes(catalogue, ["primary_category", "price_usd"]).where(
        F.col("price_usd").isNotNull()
    )
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return dims.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("products"), q.alias("_q")
    ).select(
        "primary_category",
        "products",
        F.col("_q")[0].alias("p25_price"),
        F.col("_q")[1].alias("p50_price"),
        F.col("_q")[2].alias("p75_price"),
    )


def approx_review_length_quantiles(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of review length per primary category."""
    dims = product_attributes(catalogue, ["primary_category"])
    rows = (
        reviews.select("product_id", "review_length")
        .where(F.col("review_length").isNotNull())
        .join(dims, "product_id", "inner")
    )
    q = F.percentile_approx("review_length", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("_q")
    ).select(
        "primary_category",
        "reviews",
        F.col("_q")[0].cast("int").alias("p50_length"),
        F.col("_q")[1].cast("int").alias("p90_length"),
    )


def daily_reviewers(reviews: DataFrame) -> DataFrame:
    """A sketch of who wrote reviews on each day, to be stored and read by :func:`reviewers_in_periods`."""
    known = reviews.where("author_id is not null and submission_time is not null")
    return known.groupBy("submission_time").agg(F.hll_sketch_agg("author_id", REVIEWER_SKETCH_BITS).alias("reviewers"))


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every calendar month, quarter and year that holds one of the days in ``submission_time``."""
    day = F.col("submission_time")

    def period(unit: str, months: int):
        start = F.trunc(day, unit)
        return F.struct(start.alias("period_start"), F.date_sub(F.add_months(start, months), 1).alias("period_end"))

    periods = F.array(period("month", 1), period("quarter", 3), period("year", 12))
    return days.select(F.explode(periods).alias("period")).select("period.*").distinct()


def reviewers_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated number of different reviewers in each period, from the stored daily sketches alone.

    ``periods`` has ``period_start`` and ``period_end``, both included. Who reviews on several days
    of a period counts once.
    """
    days = periods.distinct().withColumn("submission_time", F.explode(F.sequence("period_start", "period_end")))
    merged = F.hll_union_agg("reviewers")
    return days.join(daily, "submission_time").groupBy("period_start", "period_end").agg(
        F.hll_sketch_estimate(merged).alias("approx_reviewers")
    )
