"""Merchandising reports on the small made-up catalogue and reviews."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.operators import approx, merchandising, metrics, models, recommendations, windows
from revlens.operators.cleaning import clean_reviews, load_catalogue
from revlens.plans import inputs
from revlens.sources.review_files import split_records

from fixtures import golden_products, golden_reviews


@pytest.fixture
def golden(spark):
    return load_catalogue(golden_products(spark)), clean_reviews(golden_reviews(spark))


def test_one_join_gives_both_reports(spark, small_tables):
    catalogue, reviews = inputs.catalogue(spark, small_tables), inputs.reviews(spark, small_tables)
    catalogue = catalogue.union(catalogue.limit(3))
    both = merchandising.brand_and_category_reports(catalogue, reviews).collect()
    brands = {r.brand_name: r for r in metrics.brand_performance(catalogue, reviews).collect()}
    found = {r.group_name: r for r in both if r.report == "brand_performance"}
    assert found.keys() == brands.keys()
    for name, r in brands.items():
        assert (found[name].reviewed_products, found[name].review_count) == (r.reviewed_products, r.review_count)
        assert found[name].avg_rating == pytest.approx(r.avg_rating)
    counts = {r.tertiary_category: r.total_reviews for r in metrics.review_count_by_category(catalogue, reviews).collect()}
    assert {r.group_name: r.review_count for r in both if r.report != "brand_performance"} == counts


def test_change_needs_the_quarter_just_before(spark, golden):
    catalogue, reviews = golden
    dated = reviews.limit(1).drop("submission_time", "rating", "product_id").join(
        spark.createDataFrame(
            [("sku1", dt.date(2022, 12, 31), 4.0), ("sku1", dt.date(2023, 1, 1), 1.0), ("sku1", dt.date(2023, 8, 1), 5.0), ("sku1", None, 5.0)],
            "product_id string, submission_time date, rating double",
        )
    )
    trend = merchandising.rating_trend_by_product(catalogue, dated).orderBy("quarter").collect()
    assert [(r.quarter.month, r.avg_rating, r.rating_change) for r in trend] == [(10, 4, None), (1, 1, -3), (7, 5, None)]


def test_shares_of_a_reviewer(golden):
    found = {r.primary_category: (r.reviews, r.share) for r in merchandising.reviewer_product_affinity(*golden).collect()}
    assert found == {"Skincare": (6, pytest.approx(6 / 7)), "Makeup": (1, pytest.approx(1 / 7))}


def test_catalogue_is_merged_and_tidied(spark, golden):
    catalogue = golden[0]
    changed = catalogue.where("product_id = 'sku1'").withColumns(
        {"brand_id": F.lit(None).cast("bigint"), "primary_category": F.lit(" skinCARE "), "price_usd": F.lit(5.0)}
    )
    brands = spark.createDataFrame([(1, "ACME Inc"), (2, "Borea"), (7, "cirrus")], "brand_id bigint, brand_name string")
    lost = catalogue.where("product_id = 'sku6'").withColumn("brand_id", F.lit(None).cast("bigint"))
    rows = catalogue.where("product_id != 'sku6'").union(changed).union(lost).union(lost)
    found = {r.product_id: r for r in merchandising.clean_catalogue(rows, brands).collect()}
    assert len(found) == 6
    first = found["sku1"]
    assert (first.brand_name, first.primary_category, first.price_usd, first.conflicting) == ("ACME Inc", "Skincare", 5, True)
    assert (found["sku6"].brand_id, found["sku6"].brand_name, found["sku6"].conflicting) == (7, "cirrus", False)


def test_complaint_words(spark, golden):
    # Made-up reviews: "sticky" stands in both low ones and in one of two others.
    texts = [(1.0, "Sticky STICKY mess"), (2.0, "so sticky"), (5.0, "sticky, lovely"), (4.0, "lovely"), (1.0, None)]
    reviews = spark.createDataFrame([("sku1", *t) for t in texts], "product_id string, rating double, review_text string")
    found = merchandising.complaint_words_by_category(golden[0], reviews, n=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("Skincare", 1, "mess", 1, 0, 0.5), ("Skincare", 2, "so", 1, 0, 0.5)]
    found = merchandising.complaint_words_by_category(golden[0], reviews).collect()
    assert {r.word: (r.low_reviews, r.other_reviews) for r in found} == {"mess": (1, 0), "so": (1, 0), "sticky": (2, 1)}


def test_ingredients(golden):
    catalogue, reviews = golden
    lists = {"sku1": " -Water, 1,2-Hexanediol, WATER -Beta-Glucan. ", "sku2": "water,  , Mica", "sku5": "Musk"}
    chosen = F.create_map(*[F.lit(x) for pair in lists.items() for x in pair])[F.col("product_id")]
    found = merchandising.ingredient_ratings(catalogue.withColumn("ingredients", chosen), reviews).collect()
    assert {r.ingredient: (r.products, r.reviews) for r in found} == {
        "water": (2, 5), "1,2-hexanediol": (1, 3), "beta-glucan": (1, 3), "mica": (1, 2),
    }


def test_recommendations_beat_or_match_popularity(spark, tables_root):
    reviews = inputs.reviews(spark, f"{tables_root}/sf0.01").persist()
    found = recommendations.recommend_products(reviews).persist()
    picks = windows.latest_review_per_author_product(reviews)
    train, held_out = (df.select("author_id", "product_id").toPandas() for df in models.split_latest(picks))
    popular = train.groupby("product_id").size().reset_index(name="n").sort_values(["n", "product_id"], ascending=[False, True])
    had = train.groupby("author_id").product_id.agg(set)
    baseline = 0
    for author, product in held_out.itertuples(index=False):
        new = (p for p in popular.product_id if p not in had[author])
        baseline += product in [p for p, _ in zip(new, range(10))]
    rows = found.toPandas()
    assert len(rows) == 10 * len(held_out) and not rows.duplicated(["author_id", "product_id"]).any()
    assert not any(r.product_id in had[r.author_id] for r in rows.itertuples())
    hits = len(rows.merge(held_out, on=["author_id", "product_id"]))
    assert hits >= 0.9 * baseline, (hits, baseline)


def test_long_fields_stay_whole():
    text = "word \n" * 50_000
    lines = f'1,"{text}",x\n2,b,c'.split("\n")
    assert [fields for _, _, fields in split_records(lines, 1)] == [["1", text, "x"], ["2", "b", "c"]]


def test_reviewers_in_any_period(spark):
    import datetime as dt

    rows = [(f"a{i % 700}", dt.date(2022, 11, 1) + dt.timedelta(i % 90)) for i in range(9000)] + [(None, dt.date(1999, 1, 1)), ("a", None)]
    daily = approx.daily_reviewers(spark.createDataFrame(rows, "author_id string, submission_time date"))
    exact = lambda start, end: len({a for a, d in rows if a and d and start <= d <= end})
    found = approx.reviewers_in_periods(daily, approx.calendar_periods(daily)).collect()
    assert len(found) == 3 + 2 + 2
    chosen = spark.createDataFrame([(dt.date(2022, 12, 30), dt.date(2023, 1, 2))] * 2, "period_start date, period_end date")
    found += approx.reviewers_in_periods(daily, chosen).collect()
    assert len(found) == 8
    for period_start, period_end, reviewers in found:
        assert abs(reviewers / exact(period_start, period_end) - 1) < 0.05
