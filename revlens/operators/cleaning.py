"""Typing the catalogue and cleaning the review export.

Each step is a ``DataFrame -> DataFrame`` function, so callers can chain them
with ``DataFrame.transform`` or use one on its own. Row-level steps pass any
extra columns through untouched.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import (
    NOT_AVAILABLE,
    fill_blank,
    parse_decimal,
    parse_int,
    parse_lenient_date,
    parse_rating,
    parse_strict_date,
    standardize_words,
)


def load_catalogue(products: DataFrame) -> DataFrame:
    """Give the catalogue's review counter and own rating their numeric types.

    ``reviews`` becomes an int (``'1,234'``, ``'12.0'`` and ``'n/a'`` give null)
    and ``rating`` a double. Every row and every other column stays as it is.
    """
    return products.withColumns(
        {"rating": parse_decimal("rating"), "reviews": parse_int("reviews")}
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column.

    Written as one "is not null" or another, so that Spark drops the whole check,
    and the columns it reads, wherever a later step asks for one of them not to be null.
    """
    return df.where(reduce(or_, (F.col(f"`{c}`").isNotNull() for c in df.columns)))


def sanitize_rating(df: DataFrame, column: str = "rating") -> DataFrame:
    """Turn a text rating into a double; anything but digits and dots becomes null."""
    return df.withColumn(column, parse_rating(column))


def mean_rating_value(df: DataFrame, column: str = "rating") -> Column:
    """The mean of a numeric rating column as a scalar subquery.

    The value stays inside the query plan, so no number travels through the
    Python driver and the plan can be rerun as a whole.
    """
    return df.select(F.avg(column)).scalar()


def impute_rating(df: DataFrame, column: str = "rating", mean: Column | None = None) -> DataFrame:
    """Replace null ratings with the unrounded mean of the present ones.

    ``mean`` defaults to the mean over ``df``. If no rating is present the mean
    is null and ratings stay null.
    """
    value = mean if mean is not None else mean_rating_value(df, column)
    return df.withColumn(column, F.coalesce(F.col(column), value))


def dedupe_reviews(df: DataFrame, key: str = "review_id", without_id: DataFrame | None = None) -> DataFrame:
    """Remove rows that are equal in every column.

    Rows that share a review id are copies of one review, so they are grouped
    by the id alone; rows without an id are compared in full. Grouping by the
    id lets Spark prune the shuffle to the columns later steps use, instead of
    moving every review's text, and a review stored many times never crowds a
    task. To find the rows without an id, all columns of ``df`` are read; pass them
    as ``without_id`` if they have been set apart already.
    """
    if key not in df.columns:
        return df.dropDuplicates()
    others = [c for c in df.columns if c != key]
    with_id = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.first(c).alias(c) for c in others])
        .select(*df.columns)
    )
    if without_id is None:
        without_id = df.where(F.col(key).isNull())
    return with_id.unionByName(without_id.dropDuplicates())


def _insert_after(df: DataFrame, anchor: str, new: dict[str, Column]) -> DataFrame:
    cols: list[Column | str] = []
    for name in df.columns:
        if name in new:
            continue
        cols.append(F.col(name))
        if name == anchor:
            cols.extend(expr.alias(alias) for alias, expr in new.items())
    if anchor not in df.columns:
        cols.extend(expr.alias(alias) for alias, expr in new.items())
    return df.select(*cols)


def flag_missing_text(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Add ``review_text_missing``: whether the raw text is null."""
    return _insert_after(df, column, {"review_text_missing": F.col(column).isNull()})


def add_review_length(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Add ``review_length``: characters (code points) of the text, null when null."""
    anchor = "review_text_missing" if "review_text_missing" in df.columns else column
    return _insert_after(df, anchor, {"review_length": F.length(column)})


def fill_missing_text(df: DataFrame, column: str = "review_text", value: str | None = NOT_AVAILABLE) -> DataFrame:
    """Replace null, empty or white-space-only text with ``value``."""
    return df.withColumn(column, fill_blank(column, value))


def standardize_brand(df: DataFrame, column: str = "brand_name") -> DataFrame:
    """Capitalize each space-separated word of the brand name: ``LOREAL paris`` -> ``Loreal Paris``."""
    return df.withColumn(column, standardize_words(column))


def parse_submission_date(df: DataFrame, column: str = "submission_time", strict: bool = False) -> DataFrame:
    """Turn review dates into dates.

    By default ``yyyy-M-d``, optionally followed by a time, is accepted; with
    ``strict=True`` only the whole text ``yyyy-MM-dd`` naming a real day is.
    """
    return df.withColumn(column, parse_strict_date(column) if strict else parse_lenient_date(column))


def strict_submission_dates(raw: DataFrame) -> DataFrame:
    """Per non-empty raw review: its id, raw date text and the date if it is exactly ``yyyy-MM-dd``."""
    return drop_empty_rows(raw).select(
        "review_id",
        "submission_time",
        parse_strict_date("submission_time").alias("submission_date"),
    )


def clean_reviews(
    raw: DataFrame, blank_text: str | None = NOT_AVAILABLE, without_id: DataFrame | None = None, impute: bool = True
) -> DataFrame:
    """Run the whole review cleaning stage.

    1. drop rows null in every column, before any fill makes them look real;
    2. repair ratings and impute missing ones with the mean over all remaining
       rows, repeats included;
    3. drop exact repeats;
    4. flag missing text and measure its length while the text is still raw;
    5. replace blank text with ``blank_text``, standardize brand names and parse dates.

    Without ``impute``, ratings that were not given, or not as a number, stay null.
    ``without_id`` are the rows of ``raw`` without a review id, if they have been set apart
    (see :func:`dedupe_reviews`).
    """
    # An empty row has no rating, so the mean over all raw rows equals the mean
    # over non-empty ones; computing it from the raw table reads one column.
    mean = mean_rating_value(raw.select(parse_rating("rating").alias("rating")))

    def rated(rows: DataFrame) -> DataFrame:
        rows = rows.transform(drop_empty_rows).transform(sanitize_rating)
        return rows.transform(impute_rating, mean=mean) if impute else rows

    return (
        rated(raw)
        .transform(dedupe_reviews, without_id=None if without_id is None else rated(without_id))
        .transform(flag_missing_text)
        .transform(add_review_length)
        .transform(fill_missing_text, value=blank_text)
        .transform(standardize_brand)
        .transform(parse_submission_date)
    )
