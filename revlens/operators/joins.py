"""Joins between the typed catalogue and the clean reviews.

Every join is an equality on ``product_id``: case and spaces count and a null
key never matches. The catalogue may repeat a product id; the *row* joins below
keep one output row per catalogue row, as a plain join does, while the
*product* helpers collapse the catalogue to one row per id first.

Join strategy is left to Spark: adaptive execution replaces a sort-merge join
with a broadcast join at run time when the measured side is small, and splits
skewed partitions of a hot product otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Review columns that clash with catalogue columns and get a ``review_`` prefix.
REVIEW_PREFIXED = ("product_name", "brand_name", "price_usd")


def product_attributes(catalogue: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per catalogue ``product_id`` with the least non-null value of each column.

    Strings compare by code point, so the result does not depend on row order.
    """
    return catalogue.groupBy("product_id").agg(*[F.min(c).alias(c) for c in columns])


def catalogue_ids(catalogue: DataFrame) -> DataFrame:
    """Distinct non-null catalogue product ids."""
    return catalogue.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def matched_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean reviews whose product is in the catalogue, each review once."""
    return reviews.join(catalogue_ids(catalogue), "product_id", "left_semi").select(*reviews.columns)


def _catalogue_side(catalogue: DataFrame) -> DataFrame:
    return catalogue.withColumnRenamed("rating", "catalog_rating")


def _review_side(reviews: DataFrame, key_alias: str | None = None) -> DataFrame:
    cols = []
    for name in reviews.columns:
        if name == "product_id":
            cols.append(F.col(name).alias(key_alias or name))
        elif name in REVIEW_PREFIXED:
            cols.append(F.col(name).alias(f"review_{name}"))
        else:
            cols.append(F.col(name))
    return reviews.select(*cols)


def enriched_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join with one merged ``product_id``.

    Catalogue columns come first, with the catalogue ``rating`` renamed
    ``catalog_rating``; the review's own ``product_name``, ``brand_name`` and
    ``price_usd`` get the prefix ``review_`` so every name is unique and the
    rows can be stored as Parquet.
    """
    return _catalogue_side(catalogue).join(_review_side(reviews), "product_id", "inner")


def join_all_columns(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join keeping both keys: the review's key is kept as ``review_product_id``."""
    left = _catalogue_side(catalogue)
    right = _review_side(reviews, key_alias="review_product_id")
    joined = left.join(right, left["product_id"] == right["review_product_id"], "inner")
    right_cols = [c for c in right.columns if c != "review_product_id"]
    return joined.select(*left.columns, *right_cols, "review_product_id")


def _with_unreviewed(paired: DataFrame, catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """``paired`` plus each catalogue row that has no review, with null review columns.

    A left outer join from the catalogue could neither broadcast the catalogue
    nor split a product with a huge share of the reviews over several tasks
    (adaptive execution splits only the preserved side of an outer join). An
    inner join, which can do both, plus an anti join for the unreviewed rows
    gives the same rows.
    """
    lonely = products_without_reviews(catalogue, reviews)
    padding = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in paired.schema.fields
        if f.name not in lonely.columns
    ]
    unreviewed = lonely.select(*lonely.columns, *padding)
    return paired.unionByName(unreviewed.select(*paired.columns))


def all_products_with_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalogue row with its matching reviews, or once with null review columns.

    Reviews of unknown products are dropped.
    """
    paired = enriched_reviews(catalogue, reviews)
    return _with_unreviewed(paired, _catalogue_side(catalogue), reviews)


def review_details(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per catalogue row and matching review: the catalogue's name and brand, and the review's rating."""
    p = catalogue.select("product_id", "product_name", "brand_name")
    r = reviews.select("product_id", "rating")
    return p.join(r, "product_id", "inner").select("product_name", "brand_name", "rating")


def products_without_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue rows whose product id no clean review carries.

    The reviews are reduced to their distinct product ids before the anti join,
    so the shuffle moves one row per product instead of one per review.
    """
    reviewed = reviews.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return catalogue.join(reviewed, "product_id", "left_anti")


def orphan_reviews(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean reviews whose product id is null or not in the catalogue."""
    return reviews.join(catalogue_ids(catalogue), "product_id", "left_anti").select(*reviews.columns)


def untitled_or_unreviewed(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join of catalogue rows to reviews, keeping pairs whose review title is null.

    That is one row per untitled review of each catalogue row, plus one row for
    each catalogue row without reviews; the output is as large as the untitled
    reviews, so it is produced where those reviews are, by an inner join.
    """
    untitled = reviews.where(F.col("review_title").isNull()).select("product_id", "review_title")
    names = catalogue.select("product_id", "product_name")
    paired = names.join(untitled, "product_id", "inner")
    return _with_unreviewed(paired, names, reviews).select("product_name", "review_title")


def broadcast_join(catalogue: DataFrame, reviews: DataFrame, how: str = "inner") -> DataFrame:
    """Join reviews to the catalogue without shuffling the reviews, when that is safe.

    Spark broadcasts the catalogue if its size in bytes, estimated or measured while
    the query runs, is within ``spark.sql.autoBroadcastJoinThreshold``, and shuffles
    both sides otherwise. It can broadcast only a side that the join doesn't preserve,
    so ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti`` with the
    reviews on the left.
    """
    return _review_side(reviews).join(_catalogue_side(catalogue), "product_id", how)
