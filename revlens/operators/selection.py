"""Row filters and derived columns over the catalogue and the clean reviews.

Filters on stored columns are pushed into the Parquet scan by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.metrics import price_band_column


def products_above_price(products: DataFrame, price: float = 2000) -> DataFrame:
    """Catalogue rows priced strictly above ``price``; null prices drop out."""
    return products.where(F.col("price_usd") > price)


def reviews_with_rating(reviews: DataFrame, rating: float = 5.0) -> DataFrame:
    """Clean reviews with exactly this rating, imputed ratings included."""
    return reviews.where(F.col("rating") == rating)


def products_in_category(products: DataFrame, category: str = "Skincare") -> DataFrame:
    """Catalogue rows of one primary category, compared exactly."""
    return products.where(F.col("primary_category") == category)


def price_category(
    products: DataFrame, low: float = 1000, high: float = 3000, as_written: bool = False
) -> DataFrame:
    """Add ``price_category``: Low, Medium (``low`` to ``high`` inclusive) or High; null price stays null.

    ``as_written=True`` gives the legacy bands instead (see
    :func:`price_category_as_written`).
    """
    if as_written:
        return price_category_as_written(products)
    return products.withColumn("price_category", price_band_column(F.col("price_usd"), low, high))


def price_category_as_written(products: DataFrame) -> DataFrame:
    """Add the price band with the legacy boundaries.

    'Medium price' only strictly between 1000 and 3000, so prices of exactly
    1000 or 3000, and null prices, land in 'High'.
    """
    price = F.col("price_usd")
    band = (
        F.when(price < 1000, "Low")
        .when((price > 1000) & (price < 3000), "Medium price")
        .otherwise("High")
    )
    return products.withColumn("price_category", band)


def review_length(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Add ``review_length``: characters of the text, null when null."""
    return df.withColumn("review_length", F.length(column))
