"""Readers for the stored source tables and their declared schemas.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Parquet carries its own schema, so nothing is inferred; the declared schemas
below document the raw layout and are used where rows are parsed from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_INFO = "product_info"
REVIEWS = "reviews"
BRANDS = "brands"
REVIEW_DELIVERIES = "review_deliveries"
REVIEW_CSV_LINES = "review_csv_lines"

# Raw review columns, in the order the review export delivers them.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("is_recommended", T.DoubleType()),
        T.StructField("helpfulness", T.DoubleType()),
        T.StructField("total_feedback_count", T.IntegerType()),
        T.StructField("total_neg_feedback_count", T.IntegerType()),
        T.StructField("total_pos_feedback_count", T.IntegerType()),
        T.StructField("submission_time", T.StringType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("skin_tone", T.StringType()),
        T.StructField("eye_color", T.StringType()),
        T.StructField("skin_type", T.StringType()),
        T.StructField("hair_color", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)

# Raw catalogue columns, in export order.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("loves_count", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("reviews", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("variation_type", T.StringType()),
        T.StructField("variation_value", T.StringType()),
        T.StructField("ingredients", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("value_price_usd", T.DoubleType()),
        T.StructField("sale_price_usd", T.DoubleType()),
        T.StructField("limited_edition", T.IntegerType()),
        T.StructField("is_new", T.IntegerType()),
        T.StructField("online_only", T.IntegerType()),
        T.StructField("out_of_stock", T.IntegerType()),
        T.StructField("is_exclusive", T.IntegerType()),
        T.StructField("primary_category", T.StringType()),
        T.StructField("secondary_category", T.StringType()),
        T.StructField("tertiary_category", T.StringType()),
    ]
)

# Columns a delivery adds in front of the review columns.
DELIVERY_KEY_FIELDS = [
    T.StructField("change_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
]
DELIVERY_SCHEMA = T.StructType(
    DELIVERY_KEY_FIELDS + [f for f in REVIEW_SCHEMA.fields if f.name != "review_id"]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored source table from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_product_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_INFO)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVIEWS)


def read_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRANDS)


def read_review_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVIEW_DELIVERIES)


def read_review_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVIEW_CSV_LINES)
