"""The nightly run on the hand-checkable fixture: stored datasets and the run report."""

import os

from fixtures import golden_products, golden_reviews
from revlens.plans import exports


def stored(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_run_report_and_rerun(spark, tmp_dir):
    products, reviews = golden_products(spark), golden_reviews(spark)
    summary = exports.run_etl(products, reviews, tmp_dir)
    assert {r.product_id: r.total_reviews for r in summary.collect()} == {"sku1": 3, "sku2": 2, "sku3": 1, "sku4": 1}
    report = spark.read.parquet(os.path.join(tmp_dir, "run_report")).first().asDict()
    assert report["reviews_read"] == 10
    assert report["dropped_empty"] == 1
    assert report["removed_repeats"] == 1
    assert report["clean_reviews_written"] == 8
    assert report["catalogue_written"] == 6
    assert report["product_summary_written"] == 4
    first = {name: stored(spark, os.path.join(tmp_dir, name)) for name in ("catalogue", "clean_reviews", "product_summary", "rating_by_product")}
    exports.run_etl(products, reviews, tmp_dir)
    again = {name: stored(spark, os.path.join(tmp_dir, name)) for name in first}
    assert again == first
    by_name = spark.read.parquet(os.path.join(tmp_dir, "rating_by_product_by_name"))
    assert "Matte/Lip" in {r.product_name for r in by_name.collect()}
