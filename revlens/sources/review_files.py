"""Parse raw CSV review export files stored as numbered lines.

A file is its lines in ``line_no`` order joined by line feeds: a header, then
records. A quoted field may span lines, so where a record starts depends on
every earlier line of its file; each file is therefore parsed in order by one
task (as Spark's own multi-line CSV reader does), while different files are
parsed in parallel. An export file holds a bounded number of records.

Within a task the splitting is done by Python's C-implemented ``csv`` reader,
which keeps an unquoted empty field (null) apart from a quoted one (``""``,
the empty string). Records are then typed and checked with Spark expressions.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine fields of an export record, in file order.
EXPORT_FIELDS = [
    "review_id",
    "author_id",
    "product_id",
    "rating",
    "is_recommended",
    "submission_time",
    "review_title",
    "review_text",
    "brand_name",
]

_TEXT = T.StringType()
# What the per-file parser emits: one row per record.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _TEXT),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("raw", _TEXT),
        *[T.StructField(f"f{i}", _TEXT) for i in range(len(EXPORT_FIELDS))],
    ]
)

# Well-formed records, typed: the declared schema of the parsed table.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _TEXT),
        T.StructField("line_no", T.LongType()),
        T.StructField("review_id", T.LongType()),
        *[T.StructField(name, _TEXT) for name in EXPORT_FIELDS[1:]],
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _TEXT),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("raw", _TEXT),
    ]
)

WHOLE_NUMBER = r"\A[0-9]+\z"

# The parser runs in Python workers; ship this module's code with each task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_records(lines: list[str], first_line_no: int) -> Iterator[tuple[int, str, list[str | None] | None]]:
    """Split one file's records (header excluded) into fields.

    Yields ``(line_no of the record's first line, raw text, fields)``; fields is
    None when the text cannot be split (a quote left open at the end of the
    file). Blank lines between records are skipped.
    """
    csv.field_size_limit(sys.maxsize)  # a review can be longer than the parser's usual 131,072 characters
    pos = 0
    n = len(lines)
    source = (line + "\n" for line in lines)
    reader = csv.reader(source, quoting=csv.QUOTE_NOTNULL, strict=False)
    while pos < n:
        start = pos
        try:
            fields = next(reader)
        except StopIteration:
            return
        except csv.Error:
            fields = None
        pos = reader.line_num
        if fields == [] or (pos - start == 1 and not lines[start].strip()):
            continue
        raw = "\n".join(lines[start:pos])
        if fields is not None and pos >= n and _open_quote(raw):
            fields = None
        yield first_line_no + start, raw, fields


def _open_quote(raw: str) -> bool:
    """True when a quoted field is still open at the end of ``raw``."""
    inside = False
    at_field_start = True
    i = 0
    while i < len(raw):
        ch = raw[i]
        if inside:
            if ch == '"':
                if i + 1 < len(raw) and raw[i + 1] == '"':
                    i += 1
                else:
                    inside = False
        elif ch == '"' and at_field_start:
            inside = True
        at_field_start = (not inside) and ch in ",\n"
        i += 1
    return inside


def _parse_file(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("line_no")
    name = pdf["file_name"].iloc[0]
    lines = pdf["line"].tolist()
    first = int(pdf["line_no"].iloc[0])
    rows = []
    width = len(EXPORT_FIELDS)
    for line_no, raw, fields in split_records(lines[1:], first + 1):
        n_fields = -1 if fields is None else len(fields)
        padded = (fields or [])[:width] + [None] * max(0, width - len(fields or []))
        rows.append([name, line_no, n_fields, raw, *padded])
    return pd.DataFrame(rows, columns=PARSED_SCHEMA.fieldNames())


def parse_review_files(lines: DataFrame) -> DataFrame:
    """Every record of every file: first line number, field count, raw text and fields."""
    return lines.groupBy("file_name").applyInPandas(_parse_file, schema=PARSED_SCHEMA)


def _well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "_ok",
        (F.col("n_fields") == len(EXPORT_FIELDS))
        & F.coalesce(F.col("f0").rlike(WHOLE_NUMBER), F.lit(False))
        & F.col("f0").try_cast("bigint").isNotNull(),
    )


def review_records(parsed: DataFrame) -> DataFrame:
    """Well-formed records typed by :data:`RECORD_SCHEMA`."""
    ok = _well_formed(parsed).where("_ok")
    return ok.select(
        "file_name",
        "line_no",
        F.col("f0").cast("bigint").alias("review_id"),
        *[F.col(f"f{i}").alias(name) for i, name in enumerate(EXPORT_FIELDS) if i > 0],
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Malformed records with their file, first line number and raw text."""
    return _well_formed(parsed).where(~F.col("_ok")).select(*QUARANTINE_SCHEMA.fieldNames())
