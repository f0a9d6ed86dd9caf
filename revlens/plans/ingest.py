"""Load CSV exports: the catalogue, the full review export, and raw review files with malformed records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import load_catalogue
from revlens.sources.review_files import parse_review_files, quarantined_records, review_records
from revlens.sources.storage import output_dir, read_csv_lossless, read_parquet, write_parquet
from revlens.sources.tables import PRODUCT_SCHEMA, REVIEW_SCHEMA, read_review_csv_lines


def read_products_csv(spark: SparkSession, path: str, records: int | None = None) -> DataFrame:
    """The catalogue from its CSV export files, typed; checks the header and, if given, the number of ``records``."""
    return load_catalogue(read_csv_lossless(spark, path, PRODUCT_SCHEMA, records))


def read_reviews_csv(spark: SparkSession, path: str, records: int | None = None) -> DataFrame:
    """The raw reviews from their CSV export files; checks the header and, if given, the number of ``records``."""
    return read_csv_lossless(spark, path, REVIEW_SCHEMA, records)


def ingest_files(lines: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse export file lines; store well-formed records and, apart, malformed ones.

    Returns the stored well-formed records.
    """
    parsed = parse_review_files(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(review_records(parsed), records_path)
        write_parquet(quarantined_records(parsed), quarantine_path)
    finally:
        parsed.unpersist()
    return read_parquet(lines.sparkSession, records_path)


def ingest_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stored export file lines of a tables folder."""
    out = output_dir(spark, "ingest_review_files")
    return ingest_files(read_review_csv_lines(spark, tables_dir), f"{out}/records", f"{out}/quarantine")
