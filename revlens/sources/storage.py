"""Sinks and file readers: Parquet datasets, partitioned copies and lossless CSV.

Output locations are always arguments. :func:`output_dir` only picks a default
home for jobs that must store something when the caller gives no place: the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "revlens.output.dir"

# CSV options that make a write followed by a read give back the same values:
# RFC 4180 quoting with doubled quotes and no trimming of edge spaces or tabs.
# A null is written as an empty field and an empty string as a quoted empty
# field (""). Spark reads both as null by default, so the reader marks a quoted
# empty field with EMPTY_MARKER, which read_csv_lossless turns back into ''.
EMPTY_MARKER = "\u0000"
LOSSLESS_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
LOSSLESS_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


# Text may span lines, so one task reads a whole CSV file; this keeps files small enough for that.
RECORDS_PER_CSV_FILE = 50_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored intermediate data and job outputs.

    Uses ``revlens.output.dir`` when set, else ``spark.checkpoint.dir``. On a
    local-mode session with neither set, a fresh folder is made and also
    registered as the checkpoint folder; a cluster session must name one.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir (or revlens.output.dir) to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="revlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of one job within this application."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/revlens/{app}/{job}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, keeping any folder the cluster set."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/revlens-checkpoints")
    return df.checkpoint()


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet dataset, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = "product_name") -> None:
    """Replace ``path`` with one folder per value of ``by``.

    Rows are first shuffled by the key so each folder gets one file instead of
    one per input partition. Slashes, equals and percent signs in values are
    escaped in folder names and come back unchanged; an empty string comes back
    as null.
    """
    df.repartition(by).write.mode("overwrite").partitionBy(by).parquet(path)


def write_days(df: DataFrame, path: str, by: str) -> None:
    """Store ``df`` with one folder per day in ``by``; days that ``df`` doesn't have keep their files."""
    writer = df.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)


def append_csv(df: DataFrame, path: str) -> str:
    """Append ``df`` to the CSV folder ``path`` and return the folder this run added.

    Each run lands in its own ``load_id=<id>`` subfolder, so earlier files stay
    and the rows of one run can be read back on their own. The options make the
    round trip lossless for nulls, empty strings, quotes, commas, line breaks,
    tabs and edge spaces.
    """
    load_id = uuid.uuid4().hex
    target = f"{path.rstrip('/')}/load_id={load_id}"
    writer = df.write.mode("append").options(**LOSSLESS_CSV_WRITE)
    writer.option("maxRecordsPerFile", RECORDS_PER_CSV_FILE).csv(target)
    return target


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType, records: int | None = None) -> DataFrame:
    """Read CSV files, such as :func:`append_csv` writes, with the schema they were written with.

    Null and empty text stay apart, and quoted text may span lines. A header that
    doesn't name the schema's columns fails the read. If the number of ``records`` is
    known, any other count raises an error.
    """
    df = spark.read.options(**LOSSLESS_CSV_READ).schema(schema).csv(path)
    if records is not None and (found := df.count()) != records:
        raise ValueError(f"{path} holds {found} records instead of {records}")
    restored = {
        f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(restored)
