"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revlens.sources.storage import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so later steps neither recompute it nor carry its lineage.

    The files stay in the shared folder with the application's other checkpoints.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/revlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
