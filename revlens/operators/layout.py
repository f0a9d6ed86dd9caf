"""Partition layout and reuse of a computed frame.

Partition counts depend on the machine and the input files, so the layout
helpers report the observed count together with a row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Reviews that one task handles comfortably, and that make an output file of a good size.
ROWS_PER_TASK = 100_000
ROWS_PER_FILE = 500_000


def partitions_for(rows: int, rows_each: int) -> int:
    """Partitions that hold about ``rows_each`` rows each, one at least."""
    return max(1, -(-rows // rows_each))


def partition_count(df: DataFrame) -> int:
    """Number of non-empty partitions of ``df`` (one small job)."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id``, ``rows``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def repartition_reviews(df: DataFrame, n: int = 5) -> DataFrame:
    """Spread rows evenly over ``n`` partitions with a round-robin shuffle.

    Useful to size output files; it does not help a keyed join, which shuffles
    by its key anyway.
    """
    return df.repartition(n)


def spread_evenly(df: DataFrame) -> DataFrame:
    """``df`` in partitions of at most about ``ROWS_PER_TASK`` rows; as it is if one would do."""
    n = partitions_for(df.count(), ROWS_PER_TASK)
    return df.repartition(n) if n > 1 else df


def coalesce_reviews(df: DataFrame, n: int = 2) -> DataFrame:
    """Merge down to ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def reuse_joined(
    joined: DataFrame,
    reports: list[Callable[[DataFrame], DataFrame]],
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> list[DataFrame]:
    """Compute ``joined`` once and run several reports from it.

    The frame is persisted (spilling to disk when memory is short, and
    recomputed from lineage if an executor is lost), each report's result is
    cached and counted while the shared frame is held, and the shared frame is
    released afterwards.
    """
    joined.persist(storage)
    try:
        results = []
        for report in reports:
            out = report(joined).persist(storage)
            out.count()
            results.append(out)
        return results
    finally:
        joined.unpersist()
