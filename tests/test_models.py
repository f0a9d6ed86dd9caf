"""The recommendation classifier on reviews made up for the test."""

import random

from revlens.operators import models
from revlens.operators.recommendations import recommend_products


def test_recommendations_are_learned_from_text(spark):
    rng = random.Random(6)
    moods = ["hate it sticky awful returned", "love it gentle lovely repurchased"]
    rows = [(i, float(i % 2), 3.0, None, " ".join(rng.sample(moods[i % 2].split(), 3))) for i in range(200)]
    rows += [(1000, None, 5.0, "never said", "love it"), (1005, 1.0, None, "Love", None), (1010, 0.0, 1.0, "awful", "")]
    schema = "review_id bigint, is_recommended double, rating double, review_title string, review_text string"
    found = {r.review_id: r for r in models.recommendation_classifier(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {*range(0, 200, 5), 1005, 1010}  # a fifth is held out; unanswered reviews are left out
    assert all(r.predicted == r.label for r in found.values())
    assert all((r.probability > 0.5) == (r.predicted == 1) for r in found.values())


def test_recommendations_leave_the_review_texts_unread(spark, tmp_dir):
    texts = "concat('made up text ', id) as review_text"
    rows = spark.range(30).selectExpr(
        "id as review_id", "cast(id % 5 as string) as author_id", "cast(id as string) as product_id",
        "'b' as brand_name", "date'2024-01-01' as submission_time", texts,
    )
    rows.write.parquet(f"{tmp_dir}/reviews")
    found = recommend_products(spark.read.parquet(f"{tmp_dir}/reviews"))
    assert "review_text" not in found._jdf.queryExecution().executedPlan().toString()
