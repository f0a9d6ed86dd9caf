"""Reports for merchandising: rating trends, what reviewers care about, and a tidy catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import standardize_words, strip_ws
from revlens.operators.joins import catalogue_ids
from revlens.operators.metrics import review_stats


def rating_trend_by_product(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and quarter with dated reviews: mean rating, and its change from the quarter just before."""
    quarters = (
        reviews.where(F.col("submission_time").isNotNull())
        .groupBy("product_id", F.trunc("submission_time", "quarter").alias("quarter"))
        .agg(F.avg("rating").alias("avg_rating"))
        .join(catalogue_ids(catalogue), "product_id", "left_semi")
    )
    by_product = Window.partitionBy("product_id").orderBy("quarter")
    follows = F.lag("quarter").over(by_product) == F.add_months("quarter", -3)
    change = F.when(follows, F.col("avg_rating") - F.lag("avg_rating").over(by_product))
    return quarters.withColumn("rating_change", change)


def _tidy(column: str):
    text = strip_ws(column)
    return F.when(text != "", text)


def product_categories(catalogue: DataFrame) -> DataFrame:
    """Each product's primary category, where case and edge spaces don't count; the least if it has several."""
    category = standardize_words(_tidy("primary_category"))
    return catalogue.groupBy("product_id").agg(F.min(category).alias("primary_category"))


def reviewer_product_affinity(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewer and primary category: their reviews there, and the share of all their matched reviews."""
    return (
        reviews.where(F.col("author_id").isNotNull())
        .groupBy("author_id", "product_id")
        .agg(F.count("*").alias("n"))
        .join(product_categories(catalogue), "product_id")
        .groupBy("author_id", "primary_category")
        .agg(F.sum("n").alias("reviews"))
        .withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("author_id")))
    )


def brand_and_category_reports(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Brand performance and reviews per tertiary category, both from one join of catalogue and reviews.

    Each joined row feeds both reports. A brand counts a product once however often
    the catalogue repeats it; a category counts every catalogue row.
    """
    rows = catalogue.groupBy("product_id", "brand_name", "tertiary_category").agg(F.count("*").alias("copies"))
    reports = F.array(
        F.struct(F.lit("brand_performance").alias("report"), F.col("brand_name").alias("group_name")),
        F.struct(F.lit("review_count_by_category").alias("report"), F.col("tertiary_category").alias("group_name")),
    )
    is_brand = F.col("report") == "brand_performance"
    per_product = (
        rows.join(review_stats(reviews), "product_id")
        .select("product_id", "copies", "n_reviews", "n_rated", "rating_sum", F.inline(reports))
        .groupBy("report", "group_name", "product_id")
        .agg(F.sum("copies").alias("copies"), *(F.first(c).alias(c) for c in ("n_reviews", "n_rated", "rating_sum")))
    )
    counted = F.when(is_brand, F.col("n_reviews")).otherwise(F.col("n_reviews") * F.col("copies"))
    return (
        per_product.groupBy("report", "group_name")
        .agg(
            F.count("*").alias("products"),
            F.sum(counted).alias("review_count"),
            F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean"),
        )
        .select(
            "report",
            "group_name",
            F.when(is_brand, F.col("products")).alias("reviewed_products"),
            "review_count",
            F.when(is_brand, F.col("mean")).alias("avg_rating"),
        )
    )


def clean_catalogue(catalogue: DataFrame, brands: DataFrame) -> DataFrame:
    """One tidy row per product: repeats merged, text trimmed, brands named as in the brand list.

    Where a product's rows differ, each column takes its least non-null value and
    ``conflicting`` is true.
    """
    others = [f for f in catalogue.schema if f.name != "product_id"]
    tidy = {f.name: _tidy(f.name) for f in others if f.dataType.typeName() == "string"}
    tidy["primary_category"] = standardize_words(tidy["primary_category"])
    row = F.struct(*(f.name for f in others))
    merged = catalogue.groupBy("product_id").agg(
        *(F.min(tidy.get(f.name, F.col(f.name))).alias(f.name) for f in others),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting"),
    )
    key = lambda name: F.lower(strip_ws(name))
    by_name = brands.groupBy(key("brand_name").alias("_name")).agg(F.min("brand_id").alias("_named_id"))
    by_id = brands.groupBy("brand_id").agg(F.min("brand_name").alias("_listed_name"))
    return (
        merged.join(by_name, key("brand_name") == F.col("_name"), "left")
        .withColumn("brand_id", F.coalesce("brand_id", "_named_id"))
        .join(by_id, "brand_id", "left")
        .withColumn("brand_name", F.coalesce("_listed_name", "brand_name"))
        .select(*catalogue.columns, "conflicting")
    )


def complaint_words_by_category(
    catalogue: DataFrame, reviews: DataFrame, n: int = 20, low_rating: float = 2.0
) -> DataFrame:
    """The ``n`` words per primary category that low-rated reviews use more often than others do.

    A word's score is the share of low reviews that contain it, less its share of the
    others. ``reviews`` are clean ones; those with null text are left out.
    """
    is_low = F.col("rating") <= low_rating
    words = F.transform(F.regexp_extract_all("review_text", F.lit(r"\p{L}+"), 0), F.lower)
    # The empty word stands in every review, so its counts are the category's totals.
    rows = (
        reviews.where(F.col("review_text").isNotNull())
        .select("product_id", is_low.alias("low"), F.array_union(F.array(F.lit("")), words).alias("words"))
        .join(product_categories(catalogue), "product_id")
    )
    counts = rows.select("primary_category", "low", F.explode("words").alias("word")).groupBy(
        "primary_category", "word"
    ).agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
    totals = counts.where(F.col("word") == "").select(
        F.col("primary_category").alias("_category"),
        F.col("low_reviews").alias("_low"),
        F.col("other_reviews").alias("_other"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    score = F.round(share("low_reviews", "_low") - share("other_reviews", "_other"), 6)
    best = Window.partitionBy("primary_category").orderBy(F.desc("score"), "word")
    return (
        counts.where(F.col("word") != "")
        .join(totals, F.col("primary_category").eqNullSafe(F.col("_category")))
        .withColumn("score", score)
        .where(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("primary_category", "rank", "word", "low_reviews", "other_reviews", "score")
    )


def ingredient_names(column: str) -> Column:
    """The ingredients in a list, in lower case; some may be empty.

    Ingredients are separated by a comma and white space, or begin with a hyphen as in
    a bulleted list, so the commas and hyphens inside chemical names split nothing.
    """
    full_list = F.regexp_replace(strip_ws(column), r"\.\z", "")
    return F.transform(F.split(full_list, r",(?=\s)|(?<!\S)-"), lambda name: F.lower(strip_ws(name)))


def ingredient_ratings(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per ingredient: the reviewed products that contain it, their reviews and mean rating."""
    names = ingredient_names("ingredients")
    products = catalogue.groupBy("product_id").agg(F.min("ingredients").alias("ingredients"))
    return (
        products.join(review_stats(reviews), "product_id")
        .select(F.explode(F.array_distinct(names)).alias("ingredient"), "n_reviews", "n_rated", "rating_sum")
        .where(F.col("ingredient") != "")
        .groupBy("ingredient")
        .agg(
            F.count("*").alias("products"),
            F.sum("n_reviews").alias("reviews"),
            F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
        )
    )
