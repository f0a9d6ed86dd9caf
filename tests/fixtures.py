"""A hand-checkable catalogue and review set with the defects the cleaning must handle.

All rows are made up for the tests.
"""

from pyspark.sql import SparkSession

from revlens.sources.tables import PRODUCT_SCHEMA, REVIEW_SCHEMA


def _product(pid, name, brand, price, size, primary, tertiary, reviews, rating, brand_id=1):
    return (pid, name, brand_id, brand, 10, rating, reviews, size, None, None, None, price, None, None,
            0, 0, 0, 0, 0, primary, "Sub", tertiary)


PRODUCTS = [
    _product("sku1", "Dew Serum", "Acme", 999.0, "30 mL", "Skincare", "Serums", "3", "4.5"),
    _product("sku2", "Dew Serum", "Borea", 1000.0, None, "Skincare", "Serums", "2", "3.5", 2),
    _product("sku3", "Night Oil", "Acme", 2000.0, "50 mL", "Skincare", None, "n/a", "n/a"),
    _product("sku4", "Matte/Lip", "Borea", 3000.0, None, "Makeup", "Lips", "1", "5", 2),
    _product("sku5", "Musk", "Acme", 3001.0, "10 mL", "Fragrance", "Perfume", None, None),
    _product("sku6", None, "Cirrus", None, None, "Makeup", "Lips", "0", None, 3),
]


def _review(rid, pid, rating, date, title, text, brand, author="a1"):
    return (rid, author, rating, 1.0, None, 0, 0, 0, date, title, text, None, None, None, None, pid, None, brand, None)


REVIEWS = [
    _review(1, "sku1", "5", "2023-01-01", "Great", "Love it", "ACME"),
    _review(2, "sku1", "1", "2023-01-02", None, None, "acme"),
    _review(3, "sku1", "oops", "2023-01-02", "Hmm", "", "Acme"),
    _review(4, "sku2", "2", "2023-02-01", "Poor", "Sticky", "BOREA"),
    _review(4, "sku2", "2", "2023-02-01", "Poor", "Sticky", "BOREA"),
    _review(5, "sku2", None, "junk", "Odd", " ", "borea"),
    _review(6, "sku3", "1.2.3", "2023-03-01", "Meh", "So so", "acme"),
    _review(7, "sku4", "5", None, "Top", "Bold", "Borea"),
    _review(8, "sku9", "3", "2023-04-01", "Lost", "No match", "L'EAU bleue"),
    (None,) * 19,
]


def golden_products(spark: SparkSession):
    return spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)


def golden_reviews(spark: SparkSession):
    return spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
