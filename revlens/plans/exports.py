"""Jobs that store datasets: the typed catalogue, clean reviews and the summaries.

Each job has two forms: one that takes explicit input frames and an output
folder, for use in a data team's own schedule, and one that takes
``(spark, tables_dir)``, reads the tables and writes under the session's shared
output folder (see :func:`revlens.sources.storage.output_dir`).

Stored datasets are written once and read back, which cuts the lineage: later
steps start from files instead of recomputing the cleaning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import approx, dashboard, joins, merchandising, metrics, search, topics, windows
from revlens.operators.cleaning import clean_reviews as clean
from revlens.operators.cleaning import drop_empty_rows
from revlens.operators.cleaning import load_catalogue as type_catalogue
from revlens.plans.inputs import brands, catalogue, raw_reviews, reviews
from revlens.sources.tables import read_product_info
from revlens.sources.storage import (
    append_csv,
    output_dir,
    read_csv_lossless,
    read_parquet,
    write_parquet,
    write_partitioned,
)


def store(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df`` and return the stored rows."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path)


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw catalogue and store it as Parquet."""
    return store(catalogue(spark, tables_dir), f"{output_dir(spark, 'load_catalogue')}/catalogue")


def clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge and tidy the catalogue to one row per product and store it as Parquet."""
    tidy = merchandising.clean_catalogue(catalogue(spark, tables_dir), brands(spark, tables_dir))
    return store(tidy, f"{output_dir(spark, 'clean_catalogue')}/clean_catalogue")


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw reviews and store them as Parquet."""
    return store(reviews(spark, tables_dir), f"{output_dir(spark, 'clean_reviews')}/clean_reviews")


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the product summary, the final dataset of the nightly run."""
    out = output_dir(spark, "product_summary")
    return store(
        metrics.product_summary(catalogue(spark, tables_dir), reviews(spark, tables_dir)),
        f"{out}/product_summary",
    )


def export_rating_by_product(ratings: DataFrame, path: str, partitioned_path: str) -> DataFrame:
    """Store per-product ratings, read them back, and store a copy with one folder per product name."""
    stored = store(ratings, path)
    write_partitioned(stored, partitioned_path, by="product_name")
    return stored


def rating_by_product_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per (product id, name, primary category), stored plain and partitioned by name."""
    out = output_dir(spark, "rating_by_product_export")
    ratings = windows.rating_by_product(catalogue(spark, tables_dir), reviews(spark, tables_dir))
    return export_rating_by_product(ratings, f"{out}/rating_by_product", f"{out}/rating_by_product_by_name")


def append_joined(catalogue_df: DataFrame, reviews_df: DataFrame, path: str) -> DataFrame:
    """Append every catalogue product with its reviews to a CSV folder; return this run's rows read back."""
    rows = joins.all_products_with_reviews(catalogue_df, reviews_df)
    added = append_csv(rows, path)
    return read_csv_lossless(rows.sparkSession, added, rows.schema)


def append_joined_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalogue-with-reviews rows to the shared CSV folder."""
    out = output_dir(spark, "append_joined_csv")
    return append_joined(catalogue(spark, tables_dir), reviews(spark, tables_dir), f"{out}/joined_csv")


def publish_dashboard(products: DataFrame, reviews_df: DataFrame, mean: float | None, out: str) -> DataFrame:
    """Store the dashboard's fact, product, reviewer and date tables; return the facts.

    ``products`` has one row per product; ``reviews_df`` are clean reviews without imputed
    ratings. The tables go to a new folder. Only when every fact has found its partners
    does ``published`` name that folder, so a dashboard never sees half a load.
    """
    load = f"{out}/load-{uuid.uuid4().hex}"
    facts = store(dashboard.review_facts(reviews_df, products, mean), f"{load}/facts")
    tables = {
        "product_id": store(dashboard.product_table(products), f"{load}/products"),
        "author_id": store(dashboard.reviewer_table(reviews_df), f"{load}/reviewers"),
        "review_date": store(dashboard.date_table(facts), f"{load}/dates"),
    }
    for key, table in tables.items():
        dashboard.check_partners(facts, table, key)
    write_parquet(facts.sparkSession.range(1).select(F.lit(load).alias("folder")), f"{out}/published")
    return facts


def dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, check and publish the tables behind the review dashboard."""
    tidy = merchandising.clean_catalogue(catalogue(spark, tables_dir), brands(spark, tables_dir))
    mean = metrics.mean_rating(raw_reviews(spark, tables_dir)).first()[0]
    return publish_dashboard(
        tidy, reviews(spark, tables_dir, impute=False), mean, output_dir(spark, "dashboard_tables")
    )


#: What the search report looks for unless told otherwise.
SEARCHES = ("broke me out", "strong smell", "dry sensitive skin")


def review_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the texts of all clean reviews, then answer the default searches from the stored index."""
    out = f"{output_dir(spark, 'review_search')}/index"
    search.build_review_index(reviews(spark, tables_dir, blank_text=None), out)
    return search.search_reviews(spark, out, list(SEARCHES))


def reviewers_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each day's reviewers, then estimate those of every month, quarter and year from it."""
    out = output_dir(spark, "reviewers_in_any_period")
    daily = store(approx.daily_reviewers(reviews(spark, tables_dir)), f"{out}/daily_reviewers")
    return approx.reviewers_in_periods(daily, approx.calendar_periods(daily))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the themes of the review texts; store the words that mark each, and return every review's main theme."""
    out = output_dir(spark, "review_topics")
    texts = store(topics.review_words(reviews(spark, tables_dir, blank_text=None)), f"{out}/words")
    by_review, words = topics.learn_topics(texts)
    write_parquet(words, f"{out}/topic_words")
    return store(by_review, f"{out}/review_topics")


def _row_count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def run_report(reviews_raw: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row of counts: reviews read, dropped as empty, removed as repeats, and rows written.

    Each count is a scalar subquery; stored datasets are counted from their
    files, which Parquet answers from metadata.
    """
    read = _row_count(reviews_raw)
    non_empty = _row_count(drop_empty_rows(reviews_raw))
    written = {name: _row_count(df) for name, df in stored.items()}
    return reviews_raw.sparkSession.range(1).select(
        read.alias("reviews_read"),
        (read - non_empty).alias("dropped_empty"),
        (non_empty - written["clean_reviews"]).alias("removed_repeats"),
        *[count.alias(f"{name}_written") for name, count in written.items()],
    )


def run_etl(products_raw: DataFrame, reviews_raw: DataFrame, out: str) -> DataFrame:
    """The nightly run: raw catalogue and reviews to the stored product summary.

    Stores, under ``out``: the typed catalogue, the clean reviews, the product
    summary, the per-product ratings with their copy partitioned by name, and a
    one-row run report with the rows read, dropped as empty, removed as repeats
    and written. Every dataset is replaced, so running twice on the same input
    leaves the same datasets. Returns the stored product summary.
    """
    typed = store(type_catalogue(products_raw), f"{out}/catalogue")
    cleaned = store(clean(reviews_raw), f"{out}/clean_reviews")
    summary = store(metrics.product_summary(typed, cleaned), f"{out}/product_summary")
    ratings = export_rating_by_product(
        windows.rating_by_product(typed, cleaned),
        f"{out}/rating_by_product",
        f"{out}/rating_by_product_by_name",
    )
    report = run_report(
        reviews_raw,
        {"clean_reviews": cleaned, "catalogue": typed, "product_summary": summary, "rating_by_product": ratings},
    )
    write_parquet(report, f"{out}/run_report")
    return summary


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole nightly run over a tables folder, stored under the shared output folder."""
    return run_etl(read_product_info(spark, tables_dir), raw_reviews(spark, tables_dir), output_dir(spark, "etl_run"))
