"""Partition layout helpers and reuse of one computed join."""

from pyspark.sql import functions as F

from revlens.operators import joins, layout, metrics
from revlens.plans import inputs


def test_repartition_then_coalesce(spark):
    df = spark.range(1000)
    spread = layout.repartition_reviews(df, 5)
    assert layout.partition_count(spread) == 5
    merged = layout.coalesce_reviews(spread, 2)
    assert layout.partition_count(merged) == 2
    profile = layout.partition_profile(merged).collect()
    assert sum(r.rows for r in profile) == 1000
    assert sorted(r.id for r in merged.collect()) == list(range(1000))


def test_reuse_joined_gives_the_same_reports(spark, small_tables):
    catalogue = inputs.catalogue(spark, small_tables)
    clean = inputs.reviews(spark, small_tables)
    joined = joins.enriched_reviews(catalogue, clean)

    def by_brand(df):
        return df.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"))

    def by_category(df):
        return df.groupBy("tertiary_category").agg(F.count(F.lit(1)).alias("total_reviews"))

    brands, categories = layout.reuse_joined(joined, [by_brand, by_category])
    assert sorted(map(tuple, categories.collect()), key=str) == sorted(
        map(tuple, metrics.review_count_by_category(catalogue, clean).collect()), key=str
    )
    assert brands.agg(F.sum("n")).first()[0] == joined.count()
