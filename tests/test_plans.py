"""Physical plans: the shapes the operators are meant to run as."""

import re

import pytest

from revlens.operators import joins, metrics, selection, windows
from revlens.plans import inputs, reports
from revlens.sources.tables import REVIEW_SCHEMA

from fixtures import REVIEWS


@pytest.fixture(autouse=True)
def no_cached_frames(spark):
    spark.catalog.clearCache()


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_is_broadcast(spark, small_tables):
    df = joins.broadcast_join(inputs.catalogue(spark, small_tables), inputs.reviews(spark, small_tables))
    df.count()
    assert "BroadcastHashJoin" in plan_of(df) or "BroadcastHashJoin" in df._jdf.queryExecution().toString()


def test_no_python_in_core_reports(spark, small_tables):
    catalogue = inputs.catalogue(spark, small_tables)
    clean = inputs.reviews(spark, small_tables)
    for df in (metrics.product_summary(catalogue, clean), windows.running_review_count(catalogue, clean)):
        text = df._jdf.queryExecution().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_price_filter_reaches_scan(spark, small_tables):
    df = selection.products_above_price(inputs.catalogue(spark, small_tables))
    assert "PushedFilters: [IsNotNull(price_usd), GreaterThan(price_usd,2000.0)]" in plan_of(df)


def test_product_count_reads_two_review_columns(spark, small_tables):
    df = metrics.review_count_by_product(inputs.catalogue(spark, small_tables), inputs.reviews(spark, small_tables))
    assert "ReadSchema: struct<review_id:bigint,product_id:string>" in plan_of(df)


@pytest.mark.parametrize(
    "report",
    [
        reports.review_count_by_product,
        reports.avg_rating_by_name,
        reports.brand_performance,
        reports.top_products_per_brand,
        reports.latest_review,
        reports.running_review_count,
        reports.trending_products,
        reports.strict_submission_dates,
        reports.duplicate_review_report,
    ],
)
def test_reports_leave_review_text_unread(spark, small_tables, report):
    scans = re.findall(r"ReadSchema: \S+", plan_of(report(spark, small_tables)))
    assert scans and not [scan for scan in scans if "review_text" in scan]


def test_reviews_without_id_are_set_apart_for_each_version_of_the_table(spark, tmp_dir):
    path = f"{tmp_dir}/reviews.parquet"
    blank = REVIEWS[-1]
    odd = [(None, "made-up author", *blank[2:])] * 2 + [(None, "another made-up author", *blank[2:])]
    for rows, expected in ((REVIEWS, 8), (REVIEWS + odd, 10), (REVIEWS[:3], 3)):
        spark.createDataFrame(rows, REVIEW_SCHEMA).write.mode("overwrite").parquet(path)
        assert inputs.reviews(spark, tmp_dir).count() == expected
        assert inputs.stated_reviews(spark, tmp_dir).count() == len([r for r in rows if r != blank])


def test_top_per_group_uses_group_limit(spark, small_tables):
    ratings = windows.rating_by_product(inputs.catalogue(spark, small_tables), inputs.reviews(spark, small_tables))
    df = windows.best_product_per_category(ratings)
    df.count()
    assert "WindowGroupLimit" in df._jdf.queryExecution().toString()


def test_clean_reviews_support_set_operations(spark, small_tables):
    clean = inputs.reviews(spark, small_tables)
    assert clean.exceptAll(clean).count() == 0
    joined = joins.all_products_with_reviews(inputs.catalogue(spark, small_tables), clean)
    assert joined.exceptAll(joined).count() == 0
