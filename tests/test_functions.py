"""Text repair rules on small made-up values, odd ones included."""

import datetime as dt

import pytest

from revlens.functions import (
    fill_blank,
    parse_decimal,
    parse_int,
    parse_lenient_date,
    parse_rating,
    parse_strict_date,
    standard_brand,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_rating_rule(spark):
    values = ["5", "10", "4.5", "5.0", " 4", "-1", "1.2.3", ".", "", "loved it", None, "4\n", "1e2"]
    assert apply(spark, parse_rating, values) == [5.0, 10.0, 4.5, 5.0, None, None, None, None, None, None, None, None, None]


def test_int_counter(spark):
    values = ["12", " 12 ", "+7", "-3", "1,234", "12.0", "n/a", None, "99999999999", "\t5\t"]
    assert apply(spark, parse_int, values) == [12, 12, 7, -3, None, None, None, None, None, 5]


def test_decimal(spark):
    values = ["4.5", " 3 ", "-1.5e2", ".5", "n/a", "NaN", "Infinity", None, "1.2.3"]
    assert apply(spark, parse_decimal, values) == [4.5, 3.0, -150.0, 0.5, None, None, None, None, None]


def test_lenient_date(spark):
    values = ["2023-01-05", "2023-1-5", " 2023-01-05 ", "2023-01-05 10:30:00", "2023-01-05T10:30", "2021-02-30",
              "2023/01/05", "01/05/2023", "unknown", "2023", "2023-01", None]
    d = dt.date(2023, 1, 5)
    assert apply(spark, parse_lenient_date, values) == [d, d, d, d, d, None, None, None, None, None, None, None]


def test_strict_date(spark):
    values = ["2023-01-05", "2023-1-5", "2023-01-05 10:30:00", "2021-02-30", " 2023-01-05", None]
    assert apply(spark, parse_strict_date, values) == [dt.date(2023, 1, 5), None, None, None, None, None]


def test_blank_fill_and_brands(spark):
    assert apply(spark, fill_blank, [None, "", "  \t", "ok", " ok "]) == [
        "Not Available", "Not Available", "Not Available", "ok", " ok "]
    assert apply(spark, standard_brand, ["L'OREAL paris ", "sovede", "SOVEDE  ", None]) == [
        "L'oreal Paris", "Sovede", "Sovede", None]


@pytest.mark.parametrize("text", ["très bien", "😍 great", "日本語"])
def test_unicode_passes_through(spark, text):
    assert apply(spark, fill_blank, [text]) == [text]
