"""Themes of review texts made up for the test."""

import random

from revlens.operators import layout, topics


def test_topics_tell_themes_apart(spark):
    rng = random.Random(3)
    themes = ["smell perfume scent strong flower", "dry skin flaky winter cream", "Broken PUMP bottle leaked box"]
    texts = [" ".join(rng.sample(themes[i % 3].split(), 4)) + f" the, {i}" for i in range(300)]
    rows = [*enumerate(texts), (900, None), (901, "123 !"), (None, "dry skin")]
    words = topics.review_words(spark.createDataFrame(rows, "review_id bigint, review_text string"))
    assert topics.telling_words(words) == sorted(" ".join(themes).lower().split())
    found, marks = topics.learn_topics(words, k=3)
    topic = {r.review_id: r.topic for r in found.collect()}
    assert set(topic) == {*range(300), 901, None}
    groups = [{topic[i] for i in range(t, 300, 3)} for t in range(3)]
    assert sorted(map(sorted, groups)) == [[0], [1], [2]]
    best = {r.word for r in marks.where(marks.topic == topic[1]).orderBy("lift", ascending=False).limit(5).collect()}
    assert best == set(themes[1].split())


def test_texts_without_telling_words(spark):
    words = topics.review_words(spark.createDataFrame([(1, "same"), (2, "same")], "review_id bigint, review_text string"))
    found, marks = topics.learn_topics(words)
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 0)] and marks.isEmpty()


def test_clustering_gets_small_partitions(spark, monkeypatch):
    rows = [(i, ["dry skin", "strong smell"][i % 2].split()) for i in range(300)]
    texts = spark.createDataFrame(rows, "review_id bigint, words array<string>").coalesce(1)
    sizes = []
    fit = topics.KMeans.fit

    def noted(self, data):
        sizes.extend(r["rows"] for r in layout.partition_profile(data).collect())
        return fit(self, data)

    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(topics.KMeans, "fit", noted)
    found, _ = topics.learn_topics(texts, k=2)
    assert sizes == [100, 100, 100]
    assert len({(r.review_id % 2, r.topic) for r in found.collect()}) == 2
