"""Splitting raw CSV export files into records."""

from pyspark.sql import functions as F

from revlens.sources.review_files import (
    parse_review_files,
    quarantined_records,
    review_records,
    split_records,
)

HEADER = "review_id,author_id,product_id,rating,is_recommended,submission_time,review_title,review_text,brand_name"


def test_quotes_nulls_and_line_breaks():
    lines = ['1,a,P1,5,1.0,2023-01-01,,"said ""wow"",', 'then left",Acme', "", '2,b,P2,4,,2023-01-02,"","  x ",Borea']
    records = list(split_records(lines, 2))
    assert [r[0] for r in records] == [2, 5]
    first = records[0][2]
    assert first[6] is None and first[7] == 'said "wow",\nthen left' and first[8] == "Acme"
    second = records[1][2]
    assert second[4] is None and second[6] == "" and second[7] == "  x "


def test_open_quote_at_end_is_unsplittable():
    records = list(split_records(['1,a,"cut short', "more"], 2))
    assert len(records) == 1 and records[0][2] is None and records[0][1] == '1,a,"cut short\nmore'


def test_ingest_law(spark):
    # Made-up export lines: one good record, one with a missing field, one with a non-numeric id.
    rows = [
        ("f1.csv", 1, HEADER),
        ("f1.csv", 2, "1,a,P1,5,1.0,2023-01-01,T,Text,Acme"),
        ("f1.csv", 3, "2,a,P1,5,1.0,2023-01-01,T,Acme"),
        ("f1.csv", 4, "x3,a,P1,5,1.0,2023-01-01,T,Text,Acme"),
        ("f2.csv", 1, HEADER),
        ("f2.csv", 2, "1,a,P1,5,1.0,2023-01-01,T,Text,Acme"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(3)
    parsed = parse_review_files(lines)
    good = review_records(parsed)
    bad = quarantined_records(parsed)
    assert good.count() == 2 and bad.count() == 2
    assert good.count() + bad.count() == parsed.count()
    assert dict(good.schema.simpleString() and [("review_id", good.schema["review_id"].dataType.simpleString())]) == {
        "review_id": "bigint"}
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [("f1.csv", 3), ("f1.csv", 4)]


def test_ingest_real_files_law(spark, small_tables):
    from revlens.sources.tables import read_review_csv_lines

    parsed = parse_review_files(read_review_csv_lines(spark, small_tables)).cache()
    assert review_records(parsed).count() + quarantined_records(parsed).count() == parsed.count()
    assert parsed.where(F.col("line_no") < 2).count() == 0
