"""Product, brand, category and reviewer metrics.

The review table is the large side, so metrics aggregate reviews per product
first (Spark combines partial aggregates before the shuffle, which also tames a
product holding a large share of all reviews) and only then join the small
per-product result to the catalogue. Means that span several products are
rebuilt from per-product sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import parse_rating
from revlens.operators.joins import catalogue_ids, product_attributes


def _mean(total: str | Column, count: str | Column) -> Column:
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.try_divide(total, count.cast("double"))


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product id: review rows, rated rows and the sum of ratings."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
    )


def catalogue_rows_with_stats(catalogue: DataFrame, reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Catalogue rows (repeats kept) that have reviews, with their product's review stats."""
    return catalogue.select("product_id", *columns).join(review_stats(reviews), "product_id", "inner")


def mean_rating(raw: DataFrame) -> DataFrame:
    """Global mean of the valid raw ratings: the value used to impute missing ones."""
    return raw.select(F.avg(parse_rating("rating")).alias("mean_rating"))


def declared_reviews_by_name(catalogue: DataFrame) -> DataFrame:
    """Sum of the catalogue's own review counter per product name (not a review count)."""
    return catalogue.groupBy("product_name").agg(F.sum("reviews").cast("bigint").alias("total_reviews"))


def catalog_rating_by_name(catalogue: DataFrame) -> DataFrame:
    """Mean of the catalogue's own rating per product name."""
    return catalogue.groupBy("product_name").agg(F.avg("rating").alias("avg_rating"))


def avg_rating_by_name(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review rating per catalogue product name over joined rows.

    A review counts once per catalogue row it pairs with; products sharing a
    name are averaged together.
    """
    rows = catalogue_rows_with_stats(catalogue, reviews, ["product_name"])
    return rows.groupBy("product_name").agg(
        _mean(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating")
    )


def review_count_by_product(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number of clean reviews of each catalogue product that has any."""
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.join(catalogue_ids(catalogue), "product_id", "left_semi")


def joined_counter_by_category(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per tertiary category, the catalogue counter summed once per joined review."""
    rows = catalogue_rows_with_stats(catalogue, reviews, ["tertiary_category", "reviews"])
    return rows.groupBy("tertiary_category").agg(
        F.sum(F.col("reviews").cast("bigint") * F.col("n_reviews")).alias("total_reviews")
    )


def review_count_by_category(
    catalogue: DataFrame, reviews: DataFrame, level: str = "tertiary_category"
) -> DataFrame:
    """Joined review rows per value of one catalogue category column."""
    rows = catalogue_rows_with_stats(catalogue, reviews, [level])
    return rows.groupBy(level).agg(F.sum("n_reviews").cast("bigint").alias("total_reviews"))


def avg_price_by_brand(catalogue: DataFrame) -> DataFrame:
    """Mean catalogue price per brand name as stored."""
    return catalogue.groupBy("brand_name").agg(F.avg("price_usd").alias("avg_price"))


def product_summary(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed catalogue product: name, brand, mean rating and number of reviews.

    Name and brand are the least values among the product's catalogue rows, so
    repeated catalogue rows neither multiply reviews nor make the result depend
    on row order.
    """
    stats = reviews.groupBy("product_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_reviews")
    )
    names = product_attributes(catalogue, ["product_name", "brand_name"])
    return names.join(stats, "product_id", "inner").select(
        "product_id", "product_name", "brand_name", "avg_rating", "total_reviews"
    )


def brand_performance(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per catalogue brand: reviewed products, linked reviews and mean rating."""
    links = catalogue.select("brand_name", "product_id").distinct()
    rows = links.join(review_stats(reviews), "product_id", "inner")
    return rows.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("reviewed_products"),
        F.sum("n_reviews").cast("bigint").alias("review_count"),
        _mean(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
    )


def top_brands(catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the most catalogue rows that carry a product name."""
    return (
        catalogue.groupBy("brand_name")
        .agg(F.count("product_name").alias("highest_products"))
        .orderBy(F.desc("highest_products"), F.asc_nulls_last("brand_name"))
        .limit(n)
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order``, numbered 1 to ``n``.

    The limit runs first as a distributed top-k, so only ``n`` rows reach the
    single-partition numbering window.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def highest_rated_products(summary: DataFrame, n: int = 10, min_reviews: int = 1) -> DataFrame:
    """The best product-summary rows by mean rating (6 decimals), ties by product id."""
    order = [F.round("avg_rating", 6).desc_nulls_last(), F.col("product_id").asc()]
    return _ranked_top(summary.where(F.col("total_reviews") >= min_reviews), order, n)


def lowest_rated_products(summary: DataFrame, n: int = 10, min_reviews: int = 1) -> DataFrame:
    """The worst product-summary rows by mean rating (6 decimals), ties by product id."""
    order = [F.round("avg_rating", 6).asc_nulls_last(), F.col("product_id").asc()]
    return _ranked_top(summary.where(F.col("total_reviews") >= min_reviews), order, n)


def trending_products(catalogue: DataFrame, reviews: DataFrame, days: int = 90, n: int = 10) -> DataFrame:
    """Products with the most reviews in the last ``days`` days before the newest review date."""
    dated = reviews.select("product_id", "submission_time").join(
        catalogue_ids(catalogue), "product_id", "left_semi"
    )
    newest = dated.select(F.max("submission_time")).scalar()
    recent = (
        dated.where(F.col("submission_time").between(F.date_sub(newest, days), newest))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("recent_reviews"))
    )
    names = product_attributes(catalogue, ["product_name"])
    order = [F.col("recent_reviews").desc(), F.col("product_id").asc()]
    ranked = _ranked_top(recent.join(names, "product_id", "inner"), order, n)
    return ranked.select("product_id", "product_name", "recent_reviews", "rank")


def category_engagement(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, reviewers, products and mean rating per category level, with subtotals.

    Level 3 is (primary, secondary, tertiary), level 2 (primary, secondary),
    level 1 primary alone and level 0 the grand total; a null category is its
    own group and is told apart from a subtotal blank by the level. Reviews are
    first reduced to (product, reviewer) pairs, so the rollup, which repeats its
    input once per level, works on pairs instead of reviews.
    """
    keys = ["primary_category", "secondary_category", "tertiary_category"]
    pairs = reviews.groupBy("product_id", "author_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"), F.sum("rating").alias("_sum")
    )
    rows = pairs.join(product_attributes(catalogue, keys), "product_id", "inner")
    agg = rows.rollup(*keys).agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").cast("bigint").alias("reviews"),
        F.count_distinct("author_id").alias("reviewers"),
        F.count_distinct("product_id").alias("products"),
        _mean(F.sum("_sum"), F.sum("_rated")).alias("avg_rating"),
    )
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return agg.select(level.alias("level"), *keys, "reviews", "reviewers", "products", "avg_rating")


def monthly_brand_ratings(brands: DataFrame, catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review volume and mean rating per canonical brand and calendar month.

    Reviews are aggregated per (product, month) before the product's brand is
    attached, so the join and the final aggregation see one row per product
    and month.
    """
    monthly = (
        reviews.where(F.col("submission_time").isNotNull())
        .groupBy("product_id", F.trunc("submission_time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"), F.sum("rating").alias("_sum"))
    )
    dims = product_attributes(catalogue, ["brand_id"]).where(F.col("brand_id").isNotNull())
    per_brand = (
        monthly.join(dims, "product_id", "inner")
        .groupBy("brand_id", "month")
        .agg(
            F.sum("_n").cast("bigint").alias("reviews"),
            _mean(F.sum("_sum"), F.sum("_rated")).alias("avg_rating"),
        )
    )
    names = brands.select("brand_id", "brand_name")
    return per_brand.join(names, "brand_id", "left").select(
        "brand_id", "brand_name", "month", "reviews", "avg_rating"
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last date, recommendation rate."""
    return (
        reviews.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("product_id").alias("products"),
            F.avg("rating").alias("avg_rating"),
            F.min("submission_time").alias("first_review"),
            F.max("submission_time").alias("last_review"),
            F.avg("is_recommended").alias("recommend_rate"),
        )
    )


def rating_distribution(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed catalogue product: reviews giving 1 to 5 stars exactly, and all others."""
    stars = {f"stars_{k}": F.count_if(F.col("rating") == float(k)) for k in range(1, 6)}
    counts = reviews.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in stars.items()], F.count(F.lit(1)).alias("_n")
    )
    other = F.col("_n") - sum((F.col(name) for name in stars), F.lit(0))
    return counts.join(catalogue_ids(catalogue), "product_id", "left_semi").select(
        "product_id", *stars, other.alias("other_ratings")
    )


def recommendation_rate_by_product(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed catalogue product: the share of answering reviewers who recommend it."""
    counts = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("is_recommended").alias("answered"),
        F.count_if(F.col("is_recommended") == 1.0).alias("recommended"),
    )
    return counts.join(catalogue_ids(catalogue), "product_id", "left_semi").select(
        "product_id", "reviews", "answered", "recommended",
        _mean("recommended", "answered").alias("recommend_rate"),
    )


def price_band_column(price: Column, low: float = 1000, high: float = 3000) -> Column:
    """'Low' below ``low``, 'Medium' from ``low`` to ``high`` inclusive, 'High' above; null stays null."""
    return (
        F.when(price < low, "Low")
        .when(price <= high, "Medium")
        .when(price > high, "High")
    )


def price_band_ratings(catalogue: DataFrame, reviews: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Mean review rating and volume per price band of the product's least price."""
    dims = product_attributes(catalogue, ["price_usd"])
    rows = dims.join(review_stats(reviews), "product_id", "inner")
    return (
        rows.groupBy(price_band_column(F.col("price_usd"), low, high).alias("price_category"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("n_reviews").cast("bigint").alias("reviews"),
            _mean(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
        )
    )


def skin_type_ratings(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed catalogue product and reviewer skin type: reviews and mean rating."""
    counts = reviews.groupBy("product_id", "skin_type").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    return counts.join(catalogue_ids(catalogue), "product_id", "left_semi")


def review_text_stats_by_category(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per primary category: reviews, reviews without text, and text length mean and maximum."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("review_text_missing")).alias("missing"),
        F.sum("review_length").alias("len_sum"),
        F.count("review_length").alias("len_n"),
        F.max("review_length").alias("len_max"),
    )
    dims = product_attributes(catalogue, ["primary_category"])
    rows = dims.join(per_product, "product_id", "inner")
    return rows.groupBy("primary_category").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.sum("missing").cast("bigint").alias("missing_text"),
        _mean(F.sum("len_sum"), F.sum("len_n")).alias("avg_length"),
        F.max("len_max").alias("max_length"),
    )


def declared_vs_actual_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per catalogue product: its declared review counter next to its clean review count."""
    declared = catalogue.groupBy("product_id").agg(F.min("reviews").alias("declared_reviews"))
    actual = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("actual_reviews"))
    joined = declared.join(actual, "product_id", "left")
    n = F.coalesce(F.col("actual_reviews"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "declared_reviews",
        n.alias("actual_reviews"),
        (n - F.col("declared_reviews").cast("bigint")).alias("difference"),
    )


def review_row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def frequent_products(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all clean reviews with a product id.

    Counts are exact: each task combines its own counts before the shuffle, so
    even a product with a third of all reviews costs one row per task.
    """
    keyed = reviews.select("product_id").where(F.col("product_id").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / total.cast("double")
    return counts.select("product_id", share.alias("share")).where(F.col("share") >= min_share)
