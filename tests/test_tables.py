"""Laws that hold on the stored tables, checked at the smallest scale."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import joins, metrics, models, windows
from revlens.plans import inputs, reports


@pytest.fixture(scope="module")
def prepared(spark, small_tables):
    catalogue = inputs.catalogue(spark, small_tables).cache()
    clean = inputs.reviews(spark, small_tables).cache()
    return catalogue, clean


def test_matched_and_orphans_cover_every_review(prepared):
    catalogue, clean = prepared
    matched = joins.matched_reviews(catalogue, clean).count()
    orphans = joins.orphan_reviews(catalogue, clean).count()
    assert matched + orphans == clean.count()


def test_summary_total_equals_matched(prepared):
    catalogue, clean = prepared
    summary = metrics.product_summary(catalogue, clean)
    assert summary.agg(F.sum("total_reviews")).first()[0] == joins.matched_reviews(catalogue, clean).count()
    assert summary.count() == summary.select("product_id").distinct().count()


def test_counts_reconcile(prepared):
    catalogue, clean = prepared
    enriched = joins.enriched_reviews(catalogue, clean).count()
    by_category = metrics.review_count_by_category(catalogue, clean).agg(F.sum("total_reviews")).first()[0]
    assert by_category == enriched
    per_product = {r.product_id: r.review_count for r in metrics.review_count_by_product(catalogue, clean).collect()}
    dist = metrics.rating_distribution(catalogue, clean).collect()
    for r in dist:
        assert r.stars_1 + r.stars_2 + r.stars_3 + r.stars_4 + r.stars_5 + r.other_ratings == per_product[r.product_id]
    running = windows.running_review_count(catalogue, clean).groupBy("product_id").agg(F.max("running_total_reviews").alias("m"))
    assert {r.product_id: r.m for r in running.collect()} == per_product


def test_category_levels_add_up(prepared):
    catalogue, clean = prepared
    rows = metrics.category_engagement(catalogue, clean).collect()
    level0 = [r.reviews for r in rows if r.level == 0]
    assert level0 == [sum(r.reviews for r in rows if r.level == 1)]


def test_product_summary_against_pandas(spark, small_tables, prepared):
    catalogue, clean = prepared
    cat = catalogue.toPandas()
    rev = clean.toPandas()
    names = cat.groupby("product_id").agg(product_name=("product_name", "min"), brand_name=("brand_name", "min"))
    m = rev[rev.product_id.isin(cat.product_id)]
    stats = m.groupby("product_id").agg(avg_rating=("rating", "mean"), total_reviews=("rating", "size"))
    expected = names.join(stats, how="inner").reset_index()
    got = metrics.product_summary(catalogue, clean).toPandas()
    merged = expected.merge(got, on="product_id", suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.total_reviews_e == merged.total_reviews_g).all()
    assert ((merged.avg_rating_e - merged.avg_rating_g).abs() < 1e-9).all()


def test_top_k_and_trending_shapes(spark, small_tables):
    top = reports.highest_rated_products(spark, small_tables).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    ratings = [round(r.avg_rating, 6) for r in top]
    assert ratings == sorted(ratings, reverse=True)
    trending = reports.trending_products(spark, small_tables).collect()
    assert len(trending) <= 10 and all(r.recent_reviews >= 1 for r in trending)


def test_frequent_products_threshold(prepared):
    _, clean = prepared
    keyed = clean.where(F.col("product_id").isNotNull())
    n = keyed.count()
    exact = {r.product_id: r["count"] / n for r in keyed.groupBy("product_id").count().collect()}
    got = {r.product_id: r.share for r in metrics.frequent_products(clean).collect()}
    assert set(got) == {p for p, s in exact.items() if s >= 0.01}


def test_rating_model_beats_product_means(spark, tables_root):
    from revlens.sources.tables import read_reviews

    raw = read_reviews(spark, f"{tables_root}/sf0.01")
    ours = models.rmse(models.rating_prediction(raw)).first()[0]
    baseline = models.rmse(models.product_mean_baseline(raw)).first()[0]
    assert ours <= 1.02 * baseline


def test_type_conformance_counts(spark, small_tables):
    rows = {(r.table_name, r.column_name): r for r in reports.type_conformance(spark, small_tables).collect()}
    raw = pd.read_parquet(f"{small_tables}/reviews.parquet")
    assert rows[("reviews", "rating")].non_null == raw.rating.notna().sum()
    assert rows[("reviews", "review_id")].failed == 0
    assert rows[("product_info", "reviews")].expected_type == "int"


def test_approx_reviewers_within_five_percent(spark, prepared, small_tables):
    from revlens.operators import approx
    from revlens.plans.inputs import brands

    catalogue, clean = prepared
    est = {r.brand_id: r.approx_reviewers for r in approx.approx_distinct_reviewers_by_brand(
        brands(spark, small_tables), catalogue, clean).collect()}
    dims = joins.product_attributes(catalogue, ["brand_id"]).where(F.col("brand_id").isNotNull())
    exact = {r.brand_id: r.n for r in clean.join(dims, "product_id").groupBy("brand_id").agg(
        F.count_distinct("author_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for brand, n in exact.items():
        assert abs(est[brand] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, prepared):
    from revlens.operators import approx

    catalogue, _ = prepared
    dims = joins.product_attributes(catalogue, ["primary_category", "price_usd"]).where(F.col("price_usd").isNotNull())
    prices = {}
    for r in dims.collect():
        prices.setdefault(r.primary_category, []).append(r.price_usd)
    for r in approx.approx_price_quantiles_by_category(catalogue).collect():
        values = sorted(prices[r.primary_category])
        n = len(values)
        assert r.products == n
        for q, got in ((0.25, r.p25_price), (0.5, r.p50_price), (0.75, r.p75_price)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_etl_run_returns_the_product_summary(spark, small_tables, prepared):
    from revlens.plans import exports

    catalogue, clean = prepared
    got = {r.product_id: (r.total_reviews, round(r.avg_rating, 9)) for r in exports.etl_run(spark, small_tables).collect()}
    want = {r.product_id: (r.total_reviews, round(r.avg_rating, 9)) for r in metrics.product_summary(catalogue, clean).collect()}
    assert got == want


def test_histories_do_not_depend_on_block_size(prepared, monkeypatch):
    catalogue, clean = prepared

    def snapshot():
        out = []
        for fn in (windows.running_review_count, windows.rating_change, windows.running_average_rating):
            rows = fn(catalogue, clean).collect()
            out.append(sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str))
        return out

    default = snapshot()
    for size in (1, 3):
        monkeypatch.setattr(windows, "ID_RANGE", size)
        assert snapshot() == default
