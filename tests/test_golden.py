"""Operators on the hand-checkable fixture, against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from fixtures import golden_products, golden_reviews
from revlens.operators import cleaning, joins, metrics, profiling, selection, windows


@pytest.fixture(scope="module")
def products(spark):
    return cleaning.load_catalogue(golden_products(spark))


@pytest.fixture(scope="module")
def raw(spark):
    return golden_reviews(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_reviews(raw).cache()


def by_id(df, key="review_id"):
    return {r[key]: r for r in df.collect()}


def test_catalogue_typing(products):
    rows = {r.product_id: r for r in products.collect()}
    assert rows["sku1"].reviews == 3 and rows["sku1"].rating == 4.5
    assert rows["sku3"].reviews is None and rows["sku3"].rating is None
    assert products.count() == 6


def test_size_null_count(spark):
    assert profiling.null_count(golden_products(spark), "size").first()[0] == 3


def test_invalid_ratings(raw):
    assert sorted(r.review_id for r in profiling.invalid_ratings(raw).collect()) == [3, 6]


def test_mean_rating_counts_repeats(raw):
    assert metrics.mean_rating(raw).first()[0] == pytest.approx(3.0)


def test_clean_reviews(clean):
    rows = by_id(clean)
    assert clean.count() == 8
    for rid in (3, 5, 6):
        assert rows[rid].rating == pytest.approx(3.0)
    assert rows[8].brand_name == "L'eau Bleue"
    assert [rows[r].review_text for r in (2, 3, 5)] == ["Not Available"] * 3
    assert rows[2].review_text_missing and not rows[3].review_text_missing
    assert rows[2].review_length is None and rows[3].review_length == 0 and rows[5].review_length == 1
    assert str(rows[1].submission_time) == "2023-01-01" and rows[5].submission_time is None
    assert clean.columns.index("review_text_missing") == clean.columns.index("review_text") + 1
    assert clean.columns.index("review_length") == clean.columns.index("review_text") + 2


def test_clean_reviews_ignores_row_order(spark, raw, clean):
    shuffled = raw.repartition(5).orderBy(F.rand(7))
    again = cleaning.clean_reviews(shuffled)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_price_filters_and_bands(products):
    assert sorted(r.product_id for r in selection.products_above_price(products).collect()) == ["sku4", "sku5"]
    bands = {r.product_id: r.price_category for r in selection.price_category(products).collect()}
    assert [bands[f"sku{i}"] for i in range(1, 7)] == ["Low", "Medium", "Medium", "Medium", "High", None]
    written = {r.product_id: r.price_category for r in selection.price_category_as_written(products).collect()}
    assert [written[f"sku{i}"] for i in range(1, 7)] == ["Low", "High", "Medium price", "High", "High", "High"]


def test_joins(products, clean):
    assert joins.join_all_columns(products, clean).count() == 7
    assert sorted(r.product_name or "" for r in joins.untitled_or_unreviewed(products, clean).collect()) == [
        "", "Dew Serum", "Musk"]
    assert sorted(r.product_id for r in joins.products_without_reviews(products, clean).collect()) == ["sku5", "sku6"]
    assert [r.review_id for r in joins.orphan_reviews(products, clean).collect()] == [8]
    assert joins.all_products_with_reviews(products, clean).count() == 9
    names = set(joins.enriched_reviews(products, clean).columns)
    assert {"catalog_rating", "review_product_name", "review_brand_name", "review_price_usd"} <= names


def test_category_aggregates(products, clean):
    counter = {r.tertiary_category: r.total_reviews for r in metrics.joined_counter_by_category(products, clean).collect()}
    assert counter == {"Serums": 13, "Lips": 1, None: None}
    counts = {r.tertiary_category: r.total_reviews for r in metrics.review_count_by_category(products, clean).collect()}
    assert counts == {"Serums": 5, "Lips": 1, None: 1}


def test_product_summary(products, clean):
    rows = {r.product_id: (round(r.avg_rating, 9), r.total_reviews) for r in metrics.product_summary(products, clean).collect()}
    assert rows == {"sku1": (3.0, 3), "sku2": (2.5, 2), "sku3": (3.0, 1), "sku4": (5.0, 1)}


def test_best_product_breaks_ties_by_id(products, clean):
    best = windows.best_product_per_category(windows.rating_by_product(products, clean))
    assert {r.primary_category: r.product_id for r in best.collect()} == {"Skincare": "sku1", "Makeup": "sku4"}


def test_latest_review(products, clean):
    latest = {r.product_id: r.review_title for r in windows.latest_review(products, clean).collect()}
    assert latest == {"sku1": "Hmm", "sku2": "Poor", "sku3": "Meh", "sku4": "Top"}


def test_running_count_puts_undated_first(products, clean):
    rows = windows.running_review_count(products, clean).where("product_id = 'sku2'").collect()
    assert {r.review_id: r.running_total_reviews for r in rows} == {5: 1, 4: 2}


def test_rating_change(products, clean):
    rows = windows.rating_change(products, clean).where("product_id = 'sku1'").collect()
    diffs = {r.review_id: r.rating_difference for r in rows}
    assert diffs[1] is None and diffs[2] == pytest.approx(-4.0) and diffs[3] == pytest.approx(2.0)


def test_ranks_share_ties(products, clean):
    ratings = windows.rating_by_product(products, clean).where("primary_category = 'Skincare'")
    rank = {r.product_id: r["rank"] for r in windows.rank_in_category(ratings).collect()}
    dense = {r.product_id: r["rank"] for r in windows.dense_rank_in_category(ratings).collect()}
    assert rank == {"sku1": 1, "sku3": 1, "sku2": 3}
    assert dense == {"sku1": 1, "sku3": 1, "sku2": 2}


def test_running_average_and_gaps(products, clean):
    rows = {r.review_id: r for r in windows.running_average_rating(products, clean).collect()}
    assert rows[1].running_avg_rating == pytest.approx(5.0)
    assert rows[3].running_avg_rating == pytest.approx(3.0)
    gaps = {r.review_id: (r.days_since_previous, r.days_to_next) for r in windows.days_between_reviews(products, clean).collect()}
    assert gaps[1] == (None, 1) and gaps[2] == (1, 0) and gaps[3] == (0, None)


def test_duplicate_report_law(raw, clean):
    report = profiling.duplicate_review_report(raw).collect()
    assert [(r.review_id, r.copies) for r in report] == [(4, 2)]
    removed = cleaning.drop_empty_rows(raw).count() - clean.count()
    assert sum(r.copies for r in report) - len(report) == removed


def test_distinct_brands_keeps_case(spark):
    assert profiling.distinct_brands(golden_products(spark)).count() == 3


def test_price_band_flag_and_strict_dates(products, raw):
    flagged = {r.product_id: r.price_category for r in selection.price_category(products, as_written=True).collect()}
    assert flagged["sku2"] == "High" and flagged["sku3"] == "Medium price"
    strict = {r.review_id: r.submission_time for r in cleaning.parse_submission_date(raw, strict=True).collect()}
    assert str(strict[1]) == "2023-01-01" and strict[5] is None
