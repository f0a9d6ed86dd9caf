"""Recommend products to returning reviewers from the products they chose before.

A product's score is the chance that the reviewer picks it next: how often its
brand's reviewers pick it, times how likely the reviewer is to pick the brand. The
latter mixes the reviewer's own past picks with everyone's.

Reviewers are never paired with the whole catalogue. A reviewer's best new products
are among the most popular of all and of each brand they know, as many as they need
beyond those they have had, so only these are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.models import split_latest
from revlens.operators.windows import latest_review_per_author_product, numbered

# Weight of everyone's brand picks against one reviewer's own, in picks.
BRAND_PRIOR = 500.0


def recommend_products(reviews: DataFrame, n: int = 10, brand_prior: float = BRAND_PRIOR) -> DataFrame:
    """The ``n`` best new products for each reviewer of three or more, whose latest pick is held out."""
    # The latest review is kept as a whole row, so the texts are left out before.
    picks = latest_review_per_author_product(
        reviews.select("author_id", "product_id", "brand_name", "review_id", "submission_time")
    )
    train, held_out = split_latest(picks)
    products = train.groupBy("product_id").agg(
        F.count("*").alias("picks"), F.coalesce(F.min("brand_name"), F.lit("")).alias("brand")
    )
    # Every product stands in the list of its brand and in the list of all, which has no name.
    lists = F.explode(F.array("brand", F.lit(None))).alias("list")
    ranked = numbered(products.select(lists, "product_id", "picks"), "list", [F.desc("picks"), F.col("product_id")])
    brand_picks = products.groupBy(F.col("brand").alias("_brand")).agg(F.sum("picks").alias("_brand_picks"))

    seen = train.join(held_out.select("author_id"), "author_id", "left_semi").select("author_id", "product_id")
    known = (
        seen.join(products, "product_id")
        .select("author_id", lists)
        .groupBy("author_id", "list")
        .agg(F.count("*").alias("own_picks"))
    )
    total = products.select(F.sum("picks")).scalar()
    # How much likelier than others the reviewer is to pick the brand.
    lift = 1 + F.coalesce(F.col("own_picks") * total / (F.col("_brand_picks") * brand_prior), F.lit(0.0))
    wanted = known.join(brand_picks, F.col("list") == F.col("_brand"), "left").select(
        "author_id",
        F.coalesce("list", F.lit("\0")).alias("list"),
        lift.alias("lift"),
        F.explode(F.sequence(F.lit(1), (F.col("own_picks") + n).cast("int"))).alias("rank"),
    )
    scored = (
        wanted.join(ranked.withColumn("list", F.coalesce("list", F.lit("\0"))), ["list", "rank"])
        .groupBy("author_id", "product_id")
        .agg(F.max(F.col("picks") / total * F.col("lift")).alias("score"))
        .join(seen, ["author_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("author_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("author_id", "rank", "product_id", "score")
    )
