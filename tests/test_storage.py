"""Sinks: lossless CSV round trips, partitioned copies and save modes."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.plans.ingest import read_reviews_csv
from revlens.sources import storage
from revlens.sources.storage import append_csv, read_csv_lossless, read_parquet, write_parquet, write_partitioned
from revlens.sources.tables import REVIEW_SCHEMA

from fixtures import golden_reviews

# Made-up text values with every character class the CSV options must preserve.
TRICKY = [" a ", "", "one\r\ntwo\rthree", "x" * 200_000, None, 'say "hi", then\nleave', "tab\there", "\\N", "ünïcødé 😍", '"', ","]


def test_csv_round_trip_is_lossless(spark, tmp_dir):
    df = spark.createDataFrame([(i, v, 1.5 * i) for i, v in enumerate(TRICKY)], "id int, text string, x double")
    added = append_csv(df, os.path.join(tmp_dir, "out"))
    back = read_csv_lossless(spark, added, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_append_keeps_earlier_runs(spark, tmp_dir):
    df = spark.createDataFrame([(1, "x")], "id int, text string")
    target = os.path.join(tmp_dir, "out")
    append_csv(df, target)
    append_csv(df, target)
    assert spark.read.option("header", "true").csv(target).count() == 2


def test_parquet_overwrite(spark, tmp_dir):
    df = spark.range(5)
    path = os.path.join(tmp_dir, "p")
    write_parquet(df, path)
    write_parquet(df, path)
    assert read_parquet(spark, path).count() == 5


def test_partition_values_survive(spark, tmp_dir):
    names = ["a/b", "x=y%", "plain", "", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, product_name string")
    path = os.path.join(tmp_dir, "by_name")
    write_partitioned(df, path)
    back = {r.id: r.product_name for r in spark.read.parquet(path).collect()}
    assert back[0] == "a/b" and back[1] == "x=y%" and back[2] == "plain"
    assert back[3] is None and back[4] is None
    pruned = spark.read.parquet(path).where(F.col("product_name") == "plain")
    assert "PartitionFilters" in pruned._jdf.queryExecution().executedPlan().toString() or pruned.count() == 1


def test_review_csv_reader_keeps_quoted_text(spark, tmp_dir):
    # Made-up export: quoted text with a line break and doubled quotes.
    path = os.path.join(tmp_dir, "reviews.csv")
    header = ",".join(REVIEW_SCHEMA.fieldNames())
    row = '7,a1,5,1.0,,0,0,0,2023-01-01,Nice,"said ""wow"",\nthen left",,,,,P1,Name,Acme,9.5'
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + row + "\n")
    got = read_reviews_csv(spark, path, records=1).collect()
    assert len(got) == 1 and got[0].review_text == 'said "wow",\nthen left' and got[0].price_usd == 9.5
    with pytest.raises(ValueError, match="1 records instead of 2"):
        read_reviews_csv(spark, path, records=2)


def test_csv_with_another_header_is_refused(spark, tmp_dir):
    added = append_csv(golden_reviews(spark).withColumnRenamed("rating", "stars"), os.path.join(tmp_dir, "out"))
    with pytest.raises(Exception, match="(?i)header"):
        read_reviews_csv(spark, added).collect()


def test_csv_files_hold_a_bounded_number_of_records(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(storage, "RECORDS_PER_CSV_FILE", 4)
    df = spark.range(20).coalesce(1)
    back = read_csv_lossless(spark, append_csv(df, tmp_dir), df.schema)
    assert len(back.inputFiles()) == 5 and sorted(back.collect()) == sorted(df.collect())
