"""Batch jobs over the review change feed: merge it, list its versions, and refresh the summary day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import changes
from revlens.operators.cleaning import load_catalogue
from revlens.operators.summary_refresh import (
    add_counters,
    counter_changes,
    daily_product_changes as product_changes,
    rating_counters,
    summary_from_counters,
)
from revlens.sources.storage import output_dir, read_parquet, write_parquet, write_days
from revlens.sources.tables import read_product_info, read_review_deliveries, read_reviews


def merge_review_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the review table, apply the whole change feed, return the reviews as they stand."""
    out = output_dir(spark, "merge_review_deliveries")
    return changes.merge_deliveries(
        read_reviews(spark, tables_dir), read_review_deliveries(spark, tables_dir), f"{out}/reviews"
    )


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each review, from the first export through all delivered edits."""
    return changes.review_history(read_reviews(spark, tables_dir), read_review_deliveries(spark, tables_dir))


def publish_product_changes(catalogue: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Store the products that changed on each delivery day in a folder of that day; return all stored days.

    Publishing days again replaces their folders and leaves those of other days alone.
    """
    write_days(product_changes(catalogue, history), path, "delivery_day")
    stored = read_parquet(catalogue.sparkSession, path)
    return stored.select("delivery_day", *[c for c in stored.columns if c != "delivery_day"])


def daily_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day, the new figures of every product whose reviews changed, for a copy kept elsewhere."""
    out = output_dir(spark, "daily_product_changes")
    catalogue = load_catalogue(read_product_info(spark, tables_dir))
    return publish_product_changes(catalogue, review_history(spark, tables_dir), f"{out}/product_changes")


class SummaryRefresher:
    """Keeps a stored review table, rating counters and product summary in step.

    ``start`` loads the review table and builds the counters; ``apply`` adds changes and
    rewrites the summary after each of their delivery days. All state is stored under
    ``out``: a new process makes a refresher for the same folder and goes on with ``apply``.

    Counters are stored as a new version for each ``apply``, next to the earlier ones. A
    note before and after tells whether it finished. If it did not, the next one counts the
    review table anew, so the same changes can simply be applied again.
    """

    def __init__(self, catalogue: DataFrame, out: str):
        self.spark = catalogue.sparkSession
        self.catalogue = catalogue
        self.table = f"{out}/reviews"
        self.counters_root = f"{out}/rating_counters"
        self.progress = f"{out}/progress"
        self.summary_path = f"{out}/product_summary"

    def _note(self, version: int, finished: bool, mode: str = "append") -> None:
        note = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(finished).alias("finished"))
        note.write.mode(mode).parquet(self.progress)

    def _store_counters(self, counters: DataFrame, version: int) -> DataFrame:
        write_parquet(counters, f"{self.counters_root}/version={version}")
        return self._counters(version)

    def _counters(self, version: int) -> DataFrame:
        return read_parquet(self.spark, f"{self.counters_root}/version={version}")

    def start(self, raw_reviews: DataFrame) -> DataFrame:
        self._note(0, False, "overwrite")
        changes.init_review_table(raw_reviews, self.table)
        counters = self._store_counters(rating_counters(changes.stored_base(self.spark, self.table)), 0)
        self._note(0, True)
        return self._publish(counters)

    def apply(self, batch: DataFrame) -> DataFrame:
        notes = read_parquet(self.spark, self.progress)
        version, finished = notes.agg(F.max(F.struct("version", "finished"))).first()[0]
        if finished:
            counters = self._counters(version)
        else:
            counters = self._store_counters(rating_counters(changes.current_reviews(self.spark, self.table)), version)
        version += 1
        self._note(version, False)
        changed = counter_changes(
            changes.stored_base(self.spark, self.table), changes.stored_changes(self.spark, self.table), batch
        )
        write_parquet(changed, f"{self.counters_root}_changes/version={version}")
        changed = read_parquet(self.spark, f"{self.counters_root}_changes/version={version}")
        changes.apply_changes(self.table, batch)
        days = [day for (day,) in changed.select("day").distinct().orderBy("day").collect()]  # one small row per day
        for day in days[:-1]:
            self._publish(add_counters(counters, changed.where(F.col("day") <= F.lit(day))))
        counters = self._store_counters(add_counters(counters, changed), version)
        summary = self._publish(counters)
        self._note(version, True)
        return summary

    def _publish(self, counters: DataFrame) -> DataFrame:
        write_parquet(summary_from_counters(self.catalogue, counters), self.summary_path)
        return read_parquet(self.spark, self.summary_path)


def refresh_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the reviews, then apply the change feed, refreshing the stored summary after each delivery day."""
    out = output_dir(spark, "refresh_product_summary")
    refresher = SummaryRefresher(load_catalogue(read_product_info(spark, tables_dir)), out)
    refresher.start(read_reviews(spark, tables_dir))
    return refresher.apply(read_review_deliveries(spark, tables_dir))
