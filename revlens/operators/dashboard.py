"""The tables behind a dashboard: one fact per review, with product, reviewer and date tables around it.

Every fact finds its partner in each table. Reviews of unlisted products and reviews
without an author belong to ``Unknown``, which has a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.cleaning import impute_rating

UNKNOWN = "Unknown"
TRAITS = ("skin_tone", "eye_color", "skin_type", "hair_color")


def review_facts(reviews: DataFrame, products: DataFrame, mean: float | None) -> DataFrame:
    """One row per clean review; ``rating_given`` tells given ratings from those filled with ``mean``.

    ``reviews`` are clean ones without imputed ratings, ``products`` has one row per product.
    """
    listed = products.select(F.col("product_id").alias("listed_id"))
    facts = reviews.withColumn("rating_given", F.col("rating").isNotNull())
    return impute_rating(facts, mean=F.lit(mean).cast("double")).join(
        listed, F.col("product_id") == F.col("listed_id"), "left"
    ).select(
        "review_id",
        F.coalesce("listed_id", F.lit(UNKNOWN)).alias("product_id"),
        F.coalesce("author_id", F.lit(UNKNOWN)).alias("author_id"),
        F.col("submission_time").alias("review_date"),
        "rating",
        "rating_given",
        "is_recommended",
        "review_length",
    )


def product_table(products: DataFrame) -> DataFrame:
    """The tidy catalogue and a row for ``Unknown``."""
    unknown = products.sparkSession.range(1).select(F.lit(UNKNOWN).alias("product_id"))
    return products.unionByName(unknown, allowMissingColumns=True)


def reviewer_table(reviews: DataFrame) -> DataFrame:
    """One row per reviewer with each trait as last stated; undated reviews count as the oldest."""
    last = F.struct("submission_time", "review_id")
    stated = [F.max_by(c, F.when(F.col(c).isNotNull(), last)).alias(c) for c in TRAITS]
    known = reviews.where("author_id is not null").groupBy("author_id").agg(*stated)
    unknown = reviews.sparkSession.range(1).select(F.lit(UNKNOWN).alias("author_id"))
    return known.where(F.col("author_id") != UNKNOWN).unionByName(unknown, allowMissingColumns=True)


def date_table(facts: DataFrame) -> DataFrame:
    """Every day from the first to the last review, with the periods it belongs to."""
    span = facts.agg(F.min("review_date").alias("first"), F.max("review_date").alias("last")).where("first is not null")
    return span.select(F.explode(F.sequence("first", "last")).alias("review_date")).select(
        "review_date",
        *(F.trunc("review_date", p).cast("date").alias(p) for p in ("week", "month", "quarter", "year")),
        (F.weekday("review_date") + 1).alias("weekday"),
    )


def check_partners(facts: DataFrame, table: DataFrame, key: str) -> None:
    """Raise an error unless every non-null ``key`` of ``facts`` has exactly one row in ``table``."""
    rows = table.groupBy(key).agg(F.count("*").alias("rows"))
    used = facts.where(F.col(key).isNotNull()).select(key).distinct()
    wrong = used.join(rows, key, "left").where(F.coalesce("rows", F.lit(0)) != 1)
    if examples := [r[0] for r in wrong.select(key).limit(5).collect()]:
        raise ValueError(f"no single row for {key} {', '.join(map(str, examples))}")
