"""The dashboard's tables: every fact finds its partners, or nothing is published."""

import os

import pytest

from revlens.operators import dashboard
from revlens.operators.cleaning import clean_reviews, load_catalogue
from revlens.plans.exports import publish_dashboard

from fixtures import golden_products, golden_reviews


def test_facts_and_their_tables(spark, tmp_dir):
    reviews = clean_reviews(golden_reviews(spark), impute=False)
    facts = publish_dashboard(load_catalogue(golden_products(spark)), reviews, 3.0, tmp_dir)
    rows = {r.review_id: r for r in facts.collect()}
    assert facts.count() == len(rows) == 8
    assert rows[8].product_id == "Unknown" and rows[1].product_id == "sku1"
    assert (rows[3].rating, rows[3].rating_given, rows[1].rating_given) == (3.0, False, True)
    folder = spark.read.parquet(os.path.join(tmp_dir, "published")).first().folder
    dates = spark.read.parquet(f"{folder}/dates")
    assert dates.count() == 91 and dates.where("review_date = '2023-01-01'").first().weekday == 7
    assert {r.author_id for r in spark.read.parquet(f"{folder}/reviewers").collect()} == {"a1", "Unknown"}


def test_traits_as_last_stated(spark):
    # Made-up reviewer who states traits at different times.
    schema = "author_id string, submission_time date, review_id int, skin_tone string, eye_color string, skin_type string, hair_color string"
    rows = [("a", None, 9, "old", "grey", None, None), ("a", None, 1, "older", None, None, None)]
    table = spark.createDataFrame(rows, schema)
    newer = spark.sql("select 'a' author_id, date'2023-01-01' submission_time, 2 review_id, 'new' skin_tone")
    found = dashboard.reviewer_table(table.unionByName(newer, allowMissingColumns=True)).where("author_id = 'a'").first()
    assert (found.skin_tone, found.eye_color, found.skin_type) == ("new", "grey", None)


def test_nothing_is_published_if_partners_are_missing_or_repeated(spark, tmp_dir):
    reviews = clean_reviews(golden_reviews(spark), impute=False)
    products = golden_products(spark)
    with pytest.raises(ValueError, match="sku1"):
        publish_dashboard(products.union(products), reviews, 3.0, tmp_dir)
    assert not os.path.exists(os.path.join(tmp_dir, "published"))
