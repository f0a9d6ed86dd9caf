"""Word search over review texts from a stored index.

The index lists, for every word, the reviews that contain it and how often. It is stored in folders by word, so a
search reads only the lists of its own words, however many reviews there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 64


def words(text: str | Column) -> Column:
    """The runs of letters in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _last_places(in_order: str) -> Column:
    """Where each distinct word of a sorted array stands for the last time, from 0."""
    places = F.transform(in_order, lambda _, i: i)
    return F.filter(places, lambda i: ~F.get(in_order, i).eqNullSafe(F.get(in_order, i + 1)))


def build_review_index(reviews: DataFrame, path: str) -> None:
    """Store the index of ``reviews`` under ``path``, replacing an earlier one.

    ``reviews`` has each review once. Reviews without text don't count; reviews without an id
    couldn't be named in a result and are left out, too. Every task stores the words of its
    own reviews in order, so texts are read once and the long list of all words is never shuffled.
    Repeats are counted within each review first, so that a task has fewer rows to sort.
    """
    texts = reviews.where("review_text is not null and review_id is not null")
    texts = texts.select("review_id", "product_id", F.sort_array(words("review_text")).alias("words"))
    texts = texts.withColumns({"length": F.size("words"), "last": _last_places("words")})
    totals = Observation()
    texts = texts.observe(totals, F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("mean_length"))

    each = texts.select("*", F.posexplode("last").alias("nth", "place"))
    times = F.col("place") - F.coalesce(F.get("last", F.col("nth") - 1), F.lit(-1))
    word = F.get("words", F.col("place"))
    found = each.select("review_id", "product_id", "length", word.alias("word"), times.alias("times"))
    found = found.withColumn("bucket", _bucket("word")).sortWithinPartitions("bucket", "word")
    found.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/words")
    row = [(totals.get["reviews"], totals.get["mean_length"])]
    stored = reviews.sparkSession.createDataFrame(row, "reviews long, mean_length double")
    stored.write.mode("overwrite").parquet(f"{path}/totals")


def search_reviews(spark: SparkSession, path: str, searches: list[str], n: int = 20) -> DataFrame:
    """The ``n`` reviews in the index at ``path`` that match each search best, by BM25 score.

    Rare words count more than common ones, and a word counts more in a short review. Case
    and order of the words in a search don't matter.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    sought = asked.select("word", _bucket("word").alias("bucket")).distinct().collect()  # the words of the searches only
    totals = spark.read.parquet(f"{path}/totals").first()
    lists = spark.read.parquet(f"{path}/words")
    lists = lists.where(F.col("bucket").isin([r.bucket for r in sought]) & F.col("word").isin([r.word for r in sought]))
    lists = lists.groupBy("word", "review_id", "product_id", "length").agg(F.sum("times").alias("times"))

    held = lists.groupBy("word").agg(F.count("*").alias("held"))
    rarity = F.log(1 + (totals.reviews - F.col("held") + 0.5) / (F.col("held") + 0.5))
    relative_length = F.col("length") / F.lit(totals.mean_length)
    score = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * relative_length)
    scored = (
        lists.join(asked.join(held, "word"), "word")
        .groupBy("search", "review_id", "product_id")
        .agg(F.round(F.sum(score), 6).alias("score"))
        .where("score > 0")
    )
    best_first = Window.partitionBy("search").orderBy(F.col("score").desc(), "review_id")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= n)
        .select("search", "rank", "review_id", "product_id", "score")
    )
