"""Models learned from reviews.

Both models train with Spark: the rating model is a regularized bias model
(global mean plus a reviewer bias and a product bias) fitted by alternating
aggregations, and the recommendation classifier is a ``pyspark.ml`` pipeline
(TF-IDF over title and text, plus the rating, into logistic regression).
Neither collects training data to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_lenient_date, parse_rating
from revlens.operators.cleaning import dedupe_reviews, drop_empty_rows

# Shrinkage of reviewer and product biases toward zero, in pseudo-reviews.
REVIEWER_SHRINK = 25.0
PRODUCT_SHRINK = 5.0
# Largest change of a product's bias, in stars, at which fitting has settled.
BIAS_TOLERANCE = 0.001
# A limit for training that never settles; it normally ends well before.
MAX_ITERATIONS = 1000
MIN_REVIEWS_TO_HOLD_OUT = 3


def rated_reviews(raw: DataFrame) -> DataFrame:
    """Clean reviews whose raw rating passed the rating rule (none imputed), with reviewer and product."""
    rows = dedupe_reviews(drop_empty_rows(raw))
    return rows.select(
        "review_id",
        "author_id",
        "product_id",
        parse_rating("rating").alias("rating"),
        parse_lenient_date("submission_time").alias("submission_time"),
    ).where(F.col("rating").isNotNull() & F.col("author_id").isNotNull() & F.col("product_id").isNotNull())


def _latest_key() -> Column:
    """Largest for the latest review: dated after undated, then date, then review id."""
    return F.struct(F.col("submission_time").isNotNull(), F.col("submission_time"), F.col("review_id"))


def split_latest(rated: DataFrame, min_reviews: int = MIN_REVIEWS_TO_HOLD_OUT) -> tuple[DataFrame, DataFrame]:
    """Hold out each active reviewer's latest review; train on every other review."""
    per_author = rated.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("review_id", _latest_key()).alias("_latest")
    )
    held_ids = per_author.where(F.col("_n") >= min_reviews).select(F.col("_latest").alias("review_id"))
    test = rated.join(held_ids, "review_id", "left_semi")
    train = rated.join(held_ids, "review_id", "left_anti")
    return train, test


def fit_biases(train: DataFrame, tolerance: float = BIAS_TOLERANCE) -> tuple[Column, DataFrame, DataFrame]:
    """Fit mean, product biases and reviewer biases by alternating shrunk averages of residuals.

    Rounds go on until no product's bias changes by more than ``tolerance``. The narrow
    training rows are kept for them, so the raw reviews are read once.
    """
    train = train.select("author_id", "product_id", "rating").persist()
    mu = train.select(F.avg("rating")).scalar()
    authors = train.select("author_id").distinct().withColumn("b_u", F.lit(0.0))
    products = None
    change = None
    while change is None or change > tolerance:
        with_u = train.join(authors, "author_id", "left")
        new_products = with_u.groupBy("product_id").agg(
            (F.sum(F.col("rating") - mu - F.coalesce("b_u", F.lit(0.0))) / (F.count(F.lit(1)) + PRODUCT_SHRINK)).alias("b_i")
        ).persist()
        with_i = train.join(new_products, "product_id", "left")
        new_authors = with_i.groupBy("author_id").agg(
            (F.sum(F.col("rating") - mu - F.coalesce("b_i", F.lit(0.0))) / (F.count(F.lit(1)) + REVIEWER_SHRINK)).alias("b_u")
        ).persist()
        # Materialize this round before releasing the previous one it was built from.
        new_authors.count()
        before = products if products is not None else new_products.withColumn("b_i", F.lit(0.0))
        before = before.withColumnRenamed("b_i", "_before")
        moved = new_products.join(before, "product_id").agg(F.max(F.abs(F.col("b_i") - F.col("_before"))))
        change = moved.first()[0] or 0.0
        for old in (products, authors):
            if old is not None:
                old.unpersist()
        products, authors = new_products, new_authors
    train.unpersist()
    return mu, products, authors


def predict_ratings(test: DataFrame, mu: Column, products: DataFrame, authors: DataFrame) -> DataFrame:
    """Predicted rating: mean plus known biases, kept within 1 to 5 stars."""
    scored = test.join(products, "product_id", "left").join(authors, "author_id", "left")
    raw = mu + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    return scored.select(
        "review_id", "author_id", "product_id", "rating",
        F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)).alias("predicted_rating"),
    )


def rating_prediction(raw: DataFrame) -> DataFrame:
    """Predict each active reviewer's latest rating from all other ratings."""
    train, test = split_latest(rated_reviews(raw))
    mu, products, authors = fit_biases(train)
    return predict_ratings(test, mu, products, authors)


def product_mean_baseline(raw: DataFrame) -> DataFrame:
    """The yardstick: each held-out rating predicted by its product's mean training rating."""
    train, test = split_latest(rated_reviews(raw))
    mu = train.select(F.avg("rating")).scalar()
    means = train.groupBy("product_id").agg(F.avg("rating").alias("_m"))
    return test.join(means, "product_id", "left").select(
        "review_id", "rating", F.coalesce("_m", mu).alias("predicted_rating")
    )


def rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of ``predicted_rating`` against ``rating``, as one row."""
    return predictions.select(F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating"), 2))).alias("rmse"))


def recommendation_features(reviews: DataFrame) -> DataFrame:
    """Labelled reviews with the text the classifier reads: title and text joined."""
    text = F.concat_ws(" ", F.coalesce("review_title", F.lit("")), F.coalesce("review_text", F.lit("")))
    return reviews.where(F.col("is_recommended").isNotNull()).select(
        "review_id",
        F.col("is_recommended").alias("label"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        text.alias("text"),
    )


def recommendation_pipeline(num_features: int = 1 << 16) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    assemble = VectorAssembler(inputCols=["rating", "tfidf"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[tokens, tf, idf, assemble, lr])


def recommendation_classifier(reviews: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Train on reviews whose id is not a multiple of ``holdout_every``; score the rest."""
    data = recommendation_features(reviews)
    is_test = F.col("review_id") % holdout_every == 0
    model = recommendation_pipeline().fit(data.where(~is_test))
    scored = model.transform(data.where(is_test))
    return scored.select(
        "review_id",
        "label",
        F.col("prediction").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
