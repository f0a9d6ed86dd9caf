"""Themes that run through the review texts.

Reviews are first clustered by their words, then the themes are sharpened in passes:
each learns which words every theme favours and gives each review the theme its words
fit best. Words that hardly any review holds, or most of them do, mark no theme and are
left out, which also bounds the vocabulary by the length of the reviews.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import layout

TOPICS = 10
LEAST_SHARE = 0.01
LARGEST_SHARE = 0.5
PASSES = 10
WORDS_SHOWN = 20


def review_words(reviews: DataFrame) -> DataFrame:
    """``review_id`` and the different ``words`` (runs of letters, in lower case) of each review that has a text."""
    words = F.regexp_extract_all(F.lower("review_text"), F.lit(r"(\p{L}+)"))
    return reviews.where("review_text is not null").select("review_id", F.array_distinct(words).alias("words"))


def telling_words(texts: DataFrame, least: float = LEAST_SHARE, largest: float = LARGEST_SHARE) -> list[str]:
    """The words that at least a share ``least`` and at most a share ``largest`` of the texts hold."""
    n = texts.select(F.count("*")).scalar()
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    rows = counts.where((F.col("count") >= least * n) & (F.col("count") <= largest * n)).select("word").collect()
    return sorted(r.word for r in rows)


def learn_topics(texts: DataFrame, k: int = TOPICS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The main ``topic`` of each review in ``texts``, and the ``words`` that mark each topic.

    ``texts`` are those of :func:`review_words`; they are read in every pass, so store them first.
    A word's ``lift`` says how many times likelier it is in the topic than elsewhere. A review
    without any telling word gets the largest topic.
    """
    spark = texts.sparkSession
    vocabulary = telling_words(texts)
    if not vocabulary:
        none = spark.createDataFrame([], "topic int, word string, lift double")
        return texts.select("review_id", F.lit(0).alias("topic")), none
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="held")
    held = vectorizer.setBinary(True).transform(texts).select("review_id", "held")
    weights = Pipeline(
        stages=[IDF(inputCol="held", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="direction")]
    ).fit(held)
    # Clustering keeps the vectors, many times larger than the stored words, and reads them again and again.
    directions = layout.spread_evenly(weights.transform(held).select("direction")).persist()
    clusters = KMeans(k=k, featuresCol="direction", predictionCol="topic", seed=seed).fit(directions)
    directions.unpersist()
    model = PipelineModel([weights, clusters])
    themes = NaiveBayes(featuresCol="held", labelCol="before", predictionCol="topic")
    for _ in range(PASSES):
        assigned = model.transform(held).select("held", F.col("topic").cast("double").alias("before"))
        model = themes.fit(assigned)
    chances = np.exp(model.theta.toArray())
    lifts = chances / (np.exp(model.pi.toArray()) @ chances)
    best = np.argsort(-lifts, axis=1, kind="stable")[:, :WORDS_SHOWN]
    rows = [(topic, vocabulary[i], float(lifts[topic, i])) for topic, words in enumerate(best) for i in words]
    marks = spark.createDataFrame(rows, "topic int, word string, lift double")
    return model.transform(held).select("review_id", F.col("topic").cast("int").alias("topic")), marks
