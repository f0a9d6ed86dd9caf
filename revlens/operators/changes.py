"""The stored review table behind the change feed.

A table is a folder with two Parquet datasets: ``base``, the reviews as first
loaded, and ``changes``, the log of every change applied since. Applying a batch
only appends to the log, so a job stopped at any moment loses nothing and a batch
applied twice changes nothing; and its cost follows the changes, not the table.
Readers merge the two: the newest change of a review wins, whatever order changes
arrived in, and reviews without changes come straight from the base.

When the log has grown large, :func:`compact_review_table` writes a smaller copy of the
table. It keeps each review's newest change, deletes included, with its time of delivery,
so that an older change that arrives later still changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.cleaning import dedupe_reviews, drop_empty_rows
from revlens.sources.tables import DELIVERY_SCHEMA, REVIEW_SCHEMA

REVIEW_COLUMNS = REVIEW_SCHEMA.fieldNames()


def base_reviews(raw: DataFrame) -> DataFrame:
    """The review table as first loaded: no all-null rows and no repeats."""
    return dedupe_reviews(drop_empty_rows(raw)).select(*REVIEW_COLUMNS)


def init_review_table(raw: DataFrame, path: str) -> None:
    """Replace the stored review table at ``path`` with the initial load of ``raw``."""
    base_reviews(raw).write.mode("overwrite").parquet(f"{path}/base")
    no_changes = raw.sparkSession.createDataFrame([], DELIVERY_SCHEMA)
    no_changes.write.mode("overwrite").parquet(f"{path}/changes")


def stored_base(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{path}/base")


def stored_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{path}/changes")


def apply_changes(path: str, deliveries: DataFrame) -> None:
    """Add a batch of changes to the stored table."""
    deliveries.select(*DELIVERY_SCHEMA.fieldNames()).write.mode("append").parquet(f"{path}/changes")


def merge(base: DataFrame, changes: DataFrame, columns: list[str] = REVIEW_COLUMNS) -> DataFrame:
    """The given columns of ``base`` after ``changes``: per review the last upsert, or nothing after a delete."""
    others = [c for c in columns if c != "review_id"]
    last = changes.groupBy("review_id").agg(
        F.max_by(F.struct("op", *others), F.struct("delivered_at", "change_id")).alias("_last")
    )
    upserts = last.where(F.col("_last.op") != "delete").select("review_id", *[f"_last.{c}" for c in others])
    untouched = base.join(changes.select("review_id").distinct(), "review_id", "left_anti")
    return untouched.select(*columns).unionByName(upserts)


def current_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The reviews as they stand: one row per surviving review id, raw review columns."""
    return merge(stored_base(spark, path), stored_changes(spark, path))


def compact_review_table(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the review table at ``path`` to ``new_path`` with one row per review.

    Both tables give the same reviews, now and after any further changes.
    """
    log = stored_changes(spark, path)
    newest = log.groupBy("review_id").agg(
        F.max_by(F.struct(*log.columns), F.struct("delivered_at", "change_id")).alias("newest")
    )
    newest.select("newest.*").write.parquet(f"{new_path}/changes")
    unchanged = stored_base(spark, path).join(log.select("review_id").distinct(), "review_id", "left_anti")
    unchanged.select(*REVIEW_COLUMNS).write.parquet(f"{new_path}/base")


def merge_deliveries(raw: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Load ``raw`` as the review table at ``path``, apply ``deliveries``, return the current reviews."""
    init_review_table(raw, path)
    apply_changes(path, deliveries)
    return current_reviews(raw.sparkSession, path)


def review_history(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of each review with the period in which it was valid.

    The first export's version has no change id and no start; each upsert adds a
    version, and the review's next change, a delete included, ends it. Only the
    changes are ordered per review; the export's rows just learn their first change.
    """
    changes = deliveries.repartition("review_id").dropDuplicates(["review_id", "change_id"])
    in_order = Window.partitionBy("review_id").orderBy("delivered_at", "change_id")
    edits = (
        changes.withColumn("valid_to", F.lead("delivered_at").over(in_order))
        .where(F.col("op") == "upsert")
        .withColumnRenamed("delivered_at", "valid_from")
    )
    first_change = deliveries.groupBy("review_id").agg(F.min("delivered_at").alias("valid_to"))
    exported = base_reviews(raw).join(first_change, "review_id", "left")
    versions = exported.unionByName(edits.drop("op"), allowMissingColumns=True)
    return versions.select(
        "review_id", "change_id", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[c for c in REVIEW_COLUMNS if c != "review_id"],
    )
