"""Reports over a tables folder: each function takes ``(spark, tables_dir)``.

They read the stored tables, prepare the catalogue and clean reviews, and
return a lazy DataFrame; nothing is stored. Parameters of the underlying
operators keep their defaults here; call the operators directly for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    alternatives,
    approx,
    cleaning,
    co_reviews,
    fair_ratings,
    joins,
    layout,
    merchandising,
    metrics,
    models,
    profiling,
    recommendations,
    selection,
    timelines,
    windows,
)
from revlens.plans.inputs import brands, catalogue, raw_reviews, reviews, stated_reviews
from revlens.sources.tables import read_product_info


# Profiles of the raw tables.


def review_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw review table as loaded."""
    return profiling.row_count(raw_reviews(spark, tables_dir))


def distinct_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct brand names of the raw catalogue."""
    return profiling.distinct_brands(read_product_info(spark, tables_dir))


def size_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows without a size."""
    return profiling.null_count(read_product_info(spark, tables_dir), "size")


def review_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the raw review table."""
    return profiling.null_profile(raw_reviews(spark, tables_dir))


def catalogue_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the raw catalogue."""
    return profiling.null_profile(read_product_info(spark, tables_dir))


def type_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per column of both raw tables that fail to convert to their intended type."""
    r = profiling.type_conformance(raw_reviews(spark, tables_dir), "reviews", profiling.EXPECTED_TYPES["reviews"])
    p = profiling.type_conformance(
        read_product_info(spark, tables_dir), "product_info", profiling.EXPECTED_TYPES["product_info"]
    )
    return r.unionByName(p)


def invalid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews whose rating is present but unusable."""
    return profiling.invalid_ratings(raw_reviews(spark, tables_dir))


def mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global mean of the valid raw ratings."""
    return metrics.mean_rating(raw_reviews(spark, tables_dir))


def duplicate_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews stored more than once, with their number of copies."""
    return profiling.duplicate_review_report(stated_reviews(spark, tables_dir))


def brand_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw review brand spellings that standardize to the same brand."""
    return profiling.brand_name_variants(raw_reviews(spark, tables_dir))


def strict_submission_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review dates parsed in the one exact format yyyy-MM-dd."""
    return cleaning.strict_submission_dates(stated_reviews(spark, tables_dir))


# Filters and derived columns.


def products_above_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products priced strictly above 2000."""
    return selection.products_above_price(catalogue(spark, tables_dir))


def five_star_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews rated exactly 5.0."""
    return selection.reviews_with_rating(reviews(spark, tables_dir))


def skincare_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products in the Skincare primary category."""
    return selection.products_in_category(catalogue(spark, tables_dir))


def price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row with its Low, Medium or High price band."""
    return selection.price_category(catalogue(spark, tables_dir))


def price_band_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row with the price band under the legacy boundaries."""
    return selection.price_category_as_written(catalogue(spark, tables_dir))


# Joins.


def join_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows joined to their clean reviews, both keys kept."""
    return joins.join_all_columns(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def review_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue name and brand with each matched review's rating."""
    return joins.review_details(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def enriched_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews joined to their catalogue rows with one merged key."""
    return joins.enriched_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def untitled_or_unreviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-joined catalogue and reviews, keeping rows without a review title."""
    return joins.untitled_or_unreviewed(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def products_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with no clean review."""
    return joins.products_without_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews of unknown or missing products."""
    return joins.orphan_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def all_products_with_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row with its clean reviews, or once when it has none."""
    return joins.all_products_with_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched reviews joined to a broadcast catalogue, when the catalogue is small enough."""
    return joins.broadcast_join(catalogue(spark, tables_dir), reviews(spark, tables_dir))


# Aggregates.


def declared_reviews_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue's own review counter summed per product name."""
    return metrics.declared_reviews_by_name(catalogue(spark, tables_dir))


def avg_rating_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review rating per catalogue product name."""
    return metrics.avg_rating_by_name(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def catalog_rating_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the catalogue's own rating per product name."""
    return metrics.catalog_rating_by_name(catalogue(spark, tables_dir))


def review_count_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per reviewed catalogue product."""
    return metrics.review_count_by_product(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def joined_counter_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue counter summed once per joined review, per tertiary category."""
    return metrics.joined_counter_by_category(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def review_count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined reviews per tertiary category."""
    return metrics.review_count_by_category(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def avg_price_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean catalogue price per brand name."""
    return metrics.avg_price_by_brand(catalogue(spark, tables_dir))


def brand_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed products, reviews and mean rating per catalogue brand."""
    return metrics.brand_performance(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten brands with the most catalogue products."""
    return metrics.top_brands(catalogue(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product summary as a lazy frame (not stored)."""
    return metrics.product_summary(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def highest_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated products of the product summary."""
    return metrics.highest_rated_products(summary(spark, tables_dir))


def lowest_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten worst-rated products of the product summary."""
    return metrics.lowest_rated_products(summary(spark, tables_dir))


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most reviews in the latest 90 days of data."""
    return metrics.trending_products(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def category_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per category level with subtotals and a grand total."""
    return metrics.category_engagement(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def monthly_brand_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review volume and mean rating per canonical brand and month."""
    return metrics.monthly_brand_ratings(
        brands(spark, tables_dir), catalogue(spark, tables_dir), reviews(spark, tables_dir)
    )


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per reviewer over all clean reviews."""
    return metrics.reviewer_activity(reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts per reviewed catalogue product."""
    return metrics.rating_distribution(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def recommendation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of answering reviewers who recommend each product."""
    return metrics.recommendation_rate_by_product(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def price_band_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and volume per price band."""
    return metrics.price_band_ratings(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def skin_type_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per product and reviewer skin type."""
    return metrics.skin_type_ratings(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def review_text_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing texts and text lengths per primary category."""
    return metrics.review_text_stats_by_category(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def declared_vs_actual_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared review counter next to the actual clean review count, per product."""
    return metrics.declared_vs_actual_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all clean reviews."""
    return metrics.frequent_products(reviews(spark, tables_dir))


def brand_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched reviews whose standardized brand differs from the catalogue's."""
    return profiling.brand_name_mismatch(catalogue(spark, tables_dir), reviews(spark, tables_dir))


# Approximate aggregates.


def approx_distinct_reviewers_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per canonical brand."""
    return approx.approx_distinct_reviewers_by_brand(
        brands(spark, tables_dir), catalogue(spark, tables_dir), reviews(spark, tables_dir)
    )


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per primary category."""
    return approx.approx_price_quantiles_by_category(catalogue(spark, tables_dir))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review length per primary category."""
    return approx.approx_review_length_quantiles(catalogue(spark, tables_dir), reviews(spark, tables_dir))


# Rankings and histories.


def ratings_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per catalogue (product id, name, primary category), not stored."""
    return windows.rating_by_product(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def best_product_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single highest-rated product of each primary category."""
    return windows.best_product_per_category(ratings_by_product(spark, tables_dir))


def rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked within their primary category, with gaps after ties."""
    return windows.rank_in_category(ratings_by_product(spark, tables_dir))


def dense_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked within their primary category, without gaps."""
    return windows.dense_rank_in_category(ratings_by_product(spark, tables_dir))


def position_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names numbered within their category, best first."""
    return windows.position_in_category(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def top_products_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated product names of each brand."""
    return windows.top_products_per_brand(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def latest_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest clean review of each catalogue product."""
    return windows.latest_review(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def latest_review_per_author_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer's newest review of each product."""
    return windows.latest_review_per_author_product(reviews(spark, tables_dir))


def running_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each product's reviews in date order."""
    return windows.running_review_count(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's rating against the product's previous review."""
    return windows.rating_change(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def running_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean rating of each product's reviews in date order."""
    return windows.running_average_rating(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def days_between_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a product's consecutive dated reviews."""
    return windows.days_between_reviews(catalogue(spark, tables_dir), reviews(spark, tables_dir))


# Merchandising.


def rating_trend_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per product and quarter, with its change from the quarter before."""
    return merchandising.rating_trend_by_product(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def reviewer_product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each reviewer's reviews in each primary category."""
    return merchandising.reviewer_product_affinity(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def brand_and_category_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand performance and category review counts from a single join."""
    return merchandising.brand_and_category_reports(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def complaint_words_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set low-rated reviews apart in each primary category."""
    with_text = reviews(spark, tables_dir, blank_text=None)
    return merchandising.complaint_words_by_category(catalogue(spark, tables_dir), with_text)


def ingredient_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviewed products contain each ingredient, and how they are rated."""
    return merchandising.ingredient_ratings(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def cheaper_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the cheaper one in its category with the most similar ingredients."""
    tidy = merchandising.clean_catalogue(catalogue(spark, tables_dir), brands(spark, tables_dir))
    return alternatives.cheaper_alternatives(tidy)


def fair_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean product ratings corrected for lenient and harsh reviewers."""
    return fair_ratings.fair_product_ratings(catalogue(spark, tables_dir), reviews(spark, tables_dir, impute=False))


# Products and reviewers over time.


def price_at_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last price known before each dated review, and how far it has moved since."""
    return timelines.price_at_review(reviews(spark, tables_dir))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a product got far more reviews than usual."""
    return timelines.review_bursts(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def rating_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between which the level of a product's ratings changed for good."""
    return timelines.rating_shift_points(catalogue(spark, tables_dir), reviews(spark, tables_dir, impute=False))


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new reviewers review again in later months."""
    return timelines.reviewer_retention(reviews(spark, tables_dir))


def products_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that the same people review, and how strongly some point to another."""
    return co_reviews.products_reviewed_together(catalogue(spark, tables_dir), reviews(spark, tables_dir))


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of people who keep reviewing the same products within days of each other."""
    return co_reviews.reviewer_rings(catalogue(spark, tables_dir), reviews(spark, tables_dir))


# Models.


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each returning reviewer that they have not reviewed."""
    return recommendations.recommend_products(reviews(spark, tables_dir))


def rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted latest rating of each active reviewer from their other ratings."""
    return models.rating_prediction(raw_reviews(spark, tables_dir))


def recommendation_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out recommendation predictions from rating, title and text."""
    return models.recommendation_classifier(reviews(spark, tables_dir))


# Layout.


def review_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition of the clean reviews spread evenly for parallel work, then merged into larger files."""
    clean = reviews(spark, tables_dir)
    rows = clean.count()
    spread = layout.repartition_reviews(clean, layout.partitions_for(rows, layout.ROWS_PER_TASK))
    merged = layout.coalesce_reviews(spread, layout.partitions_for(rows, layout.ROWS_PER_FILE))
    return layout.partition_profile(spread).withColumn("step", F.lit("repartition")).unionByName(
        layout.partition_profile(merged).withColumn("step", F.lit("coalesce"))
    ).select("step", "partition_id", "rows")
