"""Product ratings corrected for lenient and harsh reviewers.

Each product and each reviewer has an effect on the rating, fitted together by least squares
with a penalty on large effects. The fit alternates: reviewers' effects from the products'
latest ones, then the reverse. Each step is one aggregation, over ratings added up per
reviewer and product beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import matched_reviews
from revlens.sources.storage import checkpointed

PENALTY = 5.0
#: How far, in stars, a fair rating may be from the exact solution.
TOLERANCE = 0.0002


def fair_product_ratings(
    catalogue: DataFrame, reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Per catalogue product: its rated reviews, their plain mean, and the mean corrected for who wrote them.

    ``reviews`` are clean ones without imputed ratings. A review without an author counts
    as one by an average reviewer.
    """
    rated = matched_reviews(catalogue, reviews).where("rating is not null")
    cells = rated.groupBy("product_id", "author_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    cells = checkpointed(cells)
    mean = cells.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0

    def effects(of: str, given: str, known: DataFrame) -> DataFrame:
        left = F.col("total") - F.col("n") * (mean + F.coalesce("effect", F.lit(0.0)))
        fitted = F.sum(left) / (F.sum("n") + penalty)
        return cells.join(known, given, "left").groupBy(of).agg(fitted.alias("effect")).where(F.col(of).isNotNull())

    products = checkpointed(cells.select("product_id").distinct().withColumn("effect", F.lit(0.0)))
    moved, settled = None, False
    while not settled:
        before = products.withColumnRenamed("effect", "before")
        products = checkpointed(effects("product_id", "author_id", effects("author_id", "product_id", products)))
        last, moved = moved, products.join(before, "product_id").agg(F.max(F.abs(F.col("effect") - F.col("before")))).first()[0]
        # Each step shrinks by about the same factor, which tells how far all steps to come would lead.
        settled = not moved or (last is not None and moved < last and moved * moved / (last - moved) <= tolerance)
    return (
        cells.groupBy("product_id")
        .agg(F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_rating"))
        .join(products, "product_id")
        .select("product_id", "reviews", "avg_rating", (F.col("effect") + mean).alias("fair_rating"))
    )
