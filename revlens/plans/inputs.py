"""The two prepared inputs almost every report starts from.

*The catalogue* is ``product_info`` with its counter and rating typed; *clean
reviews* are ``reviews`` after the full cleaning stage. Both are lazy frames,
so a report reads only the columns it uses. The exception are reviews without an
id, which can be told apart only by all their columns: they are set apart in one
pass over the table, which all reports of a session share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.cleaning import clean_reviews, drop_empty_rows, load_catalogue
from revlens.sources.storage import output_dir
from revlens.sources.tables import read_brands, read_product_info, read_reviews


#: Where this process has stored the reviews without an id, by version of the review table; None if it has none.
_SET_APART: dict[tuple[str, int], str | None] = {}


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalogue(read_product_info(spark, tables_dir))


def raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, tables_dir)


def reviews_without_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews that have no id but are not empty, stored apart until the table's files change."""
    raw = read_reviews(spark, tables_dir)
    files = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    version = (spark.sparkContext.applicationId, int(state or 0))
    if version not in _SET_APART:
        path = f"{output_dir(spark, 'reviews_without_id')}/{uuid.uuid4().hex}"
        drop_empty_rows(raw.where(F.col("review_id").isNull())).write.parquet(path)
        _SET_APART[version] = None if spark.read.schema(raw.schema).parquet(path).isEmpty() else path
    path = _SET_APART[version]
    return spark.read.schema(raw.schema).parquet(path) if path else raw.where(F.lit(False))


def stated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews that are not null in every column."""
    with_id = read_reviews(spark, tables_dir).where(F.col("review_id").isNotNull())
    return with_id.unionByName(reviews_without_id(spark, tables_dir))


def reviews(spark: SparkSession, tables_dir: str, **options: object) -> DataFrame:
    """Clean reviews; ``options`` are those of :func:`revlens.operators.cleaning.clean_reviews`."""
    return clean_reviews(read_reviews(spark, tables_dir), without_id=reviews_without_id(spark, tables_dir), **options)


def brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_brands(spark, tables_dir)
