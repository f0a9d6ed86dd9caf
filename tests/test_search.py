"""The review index against scores worked out directly, over texts made up for the test."""

import math
import random
import re
from collections import Counter

from revlens.operators import search


def plain_search(texts, sought, n):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W\d_]+", text)]
    docs = {i: Counter(split(t)) for i, t in texts.items()}
    mean = sum(c.total() for c in docs.values()) / len(docs)
    held = Counter(w for c in docs.values() for w in c)
    rarity = lambda w: math.log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5))
    weight = lambda c, w: 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
    scores = {i: round(sum(rarity(w) * weight(c, w) for w in set(split(sought)) if c[w]), 6) for i, c in docs.items()}
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:n]


def test_search_equals_plain_scores(spark, tmp_dir):
    rng = random.Random(2)
    vocabulary = ["skin", "Dry", "smell", "ÉTÉ", "don't", "oil-free", "strong", "x2", "好", "red", "the", "the", "the"]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30))) for i in range(300)} | {900: "123 !", 901: "skin " * 5000}
    rows = [(i, "p", t) for i, t in texts.items()] + [(902, "p", None), (None, "p", "skin without an id")]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id string, review_text string")
    for _ in range(2):  # building it again replaces it
        search.build_review_index(reviews, f"{tmp_dir}/index")
    searches = ["dry SKIN", "the été", "nothing like it", "", "t", "dry SKIN"]
    found = search.search_reviews(spark, f"{tmp_dir}/index", searches, n=15).orderBy("search", "rank").collect()
    for sought in searches:
        expected = plain_search(texts, sought, 15)
        rows = [r for r in found if r.search == sought]
        assert [r.rank for r in rows] == list(range(1, len(expected) + 1))
        assert [(r.review_id, round(r.score, 5)) for r in rows] == [(i, round(s, 5)) for i, s in expected]


def test_search_reads_only_its_words(spark, tmp_dir):
    reviews = spark.createDataFrame([(1, "p", "a few words")], "review_id bigint, product_id string, review_text string")
    search.build_review_index(reviews, tmp_dir)
    plan = search.search_reviews(spark, tmp_dir, ["few"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,few)" in plan


def test_texts_are_read_once_to_build_the_index(spark, tmp_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, "p", f"made up text {i}") for i in range(20)]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id string, review_text string")
    search.build_review_index(reviews.mapInArrow(counted, reviews.schema), tmp_dir)
    assert read.value == len(rows)


def test_index_holds_a_word_once_per_review(spark, tmp_dir):
    rows = [(1, "p", "Skin, dry skin: SKIN"), (2, "p", "dry"), (3, "p", "?!"), (4, "p", "")]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id string, review_text string")
    search.build_review_index(reviews, tmp_dir)
    stored = spark.read.parquet(f"{tmp_dir}/words").select("review_id", "word", "times", "length").collect()
    assert sorted(map(tuple, stored)) == [(1, "dry", 1, 4), (1, "skin", 3, 4), (2, "dry", 1, 1)]


def test_review_given_twice_is_found_once(spark, tmp_dir):
    rows = [(1, None, "red skin"), (1, None, "red skin"), (2, "p", "dry skin")]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id string, review_text string")
    search.build_review_index(reviews, tmp_dir)
    found = search.search_reviews(spark, tmp_dir, ["red"]).collect()
    score = math.log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 0.3 + 0.9)
    assert [(r.review_id, r.product_id, r.score) for r in found] == [(1, None, round(score, 6))]
