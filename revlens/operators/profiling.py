"""Data-quality profiles of the raw tables.

Each profile is one pass over the table: all counters of a table are
computed by a single aggregation, which Spark combines per task before the
final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    parse_decimal,
    parse_int,
    parse_lenient_date,
    parse_rating,
    standard_brand,
)
from revlens.operators.cleaning import drop_empty_rows

# The type each text column of the raw tables is meant to have, keyed by table.
EXPECTED_TYPES = {
    "reviews": {"rating": "double", "submission_time": "date"},
    "product_info": {"rating": "double", "reviews": "int"},
}


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as one row, repeats and empty rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_brands(products: DataFrame) -> DataFrame:
    """Distinct brand names exactly as stored, null included."""
    return products.select("brand_name").distinct()


def null_count(df: DataFrame, column: str = "size") -> DataFrame:
    """Number of rows where ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, under each column's name, the number of nulls in that column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def _converts(value: Column, expected: str) -> Column:
    if expected == "double":
        return parse_decimal(value)
    if expected == "int":
        return parse_int(value)
    if expected == "date":
        return parse_lenient_date(value)
    raise ValueError(f"no conversion rule for {expected}")


def type_conformance(df: DataFrame, table_name: str, expected: dict[str, str]) -> DataFrame:
    """Per column: stored and intended type, non-null values and values that fail to convert.

    A column whose intended type is its stored type never fails.
    """
    aggs = []
    entries = []
    for i, field in enumerate(df.schema.fields):
        stored = field.dataType.simpleString()
        target = expected.get(field.name, stored)
        c = F.col(field.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if target == stored:
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
        else:
            aggs.append(F.count_if(c.isNotNull() & _converts(c, target).isNull()).alias(f"f{i}"))
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(stored).alias("stored_type"),
                F.lit(target).alias("expected_type"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"f{i}").alias("failed"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def invalid_ratings(raw: DataFrame) -> DataFrame:
    """Raw reviews whose rating is present but not a usable number."""
    return raw.where(F.col("rating").isNotNull() & parse_rating("rating").isNull())


def duplicate_review_report(raw: DataFrame) -> DataFrame:
    """Review ids stored more than once, with the number of copies."""
    return (
        drop_empty_rows(raw)
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def brand_name_variants(raw: DataFrame) -> DataFrame:
    """Raw brand spellings that standardize to a brand with two or more spellings.

    Spellings are counted first, so the window that groups them by standard
    brand sees one row per distinct spelling, never one per review.
    """
    spellings = (
        raw.where(F.col("brand_name").isNotNull())
        .groupBy(F.col("brand_name").alias("raw_brand"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("standard_brand", standard_brand("raw_brand"))
    )
    w = Window.partitionBy("standard_brand")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("raw_brand", "standard_brand", "rows")
    )


def brand_name_mismatch(catalogue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Matched reviews whose standardized brand differs from the catalogue's standardized brand."""
    dims = catalogue.groupBy("product_id").agg(F.min("brand_name").alias("_catalog_brand"))
    rows = reviews.select("review_id", "product_id", "brand_name").join(dims, "product_id", "inner")
    ours = standard_brand("brand_name")
    theirs = standard_brand("_catalog_brand")
    return rows.where(ours.isNotNull() & theirs.isNotNull() & (ours != theirs)).select(
        "review_id",
        "product_id",
        ours.alias("review_brand_name"),
        theirs.alias("catalog_brand_name"),
    )
