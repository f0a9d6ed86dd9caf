"""Alerts for falling ratings against a change-by-change model, over a feed made up for the test."""

import datetime as dt
import os
import random

from revlens.sources.tables import DELIVERY_SCHEMA
from revlens.streaming import deliveries as streams

from test_changes import change


def plain_alerts(feed):
    """The alerts of a feed, each product's changes judged one after the other."""
    now = max(r[3] for r in feed)
    rating, product = (DELIVERY_SCHEMA.fieldNames().index(x) for x in ("rating", "product_id"))
    stars = lambda r: float(r[rating]) if r[rating] and r[rating].replace(".", "").isdigit() else 0.0
    usable = {r[0]: r for r in feed if r[2] == "upsert" and r[product] and 1 <= stars(r) <= 5}
    silence, alerts = dt.timedelta(days=14), []
    for name in {r[product] for r in usable.values()}:
        seen, alert, last = [], None, None
        for r in sorted((r for r in usable.values() if r[product] == name), key=lambda r: (r[3], r[0])):
            if alert and r[3] >= last + silence:
                alert[3], alert = last + silence, None
            seen.append(stars(r))
            older, last = seen[:-5], r[3]
            low = len(older) >= 5 and sum(seen[-5:]) * len(older) <= 5 * (sum(older) - len(older))
            if low and not alert:
                alert = [r[0], name, r[3], None, sum(seen[-5:]) / 5, sum(older) / len(older)]
                alerts.append(alert)
            elif alert and not low:
                alert[3], alert = r[3], None
        if alert and last + silence <= now:
            alert[3] = last + silence
    return sorted(map(tuple, alerts))


def test_alerts_equal_a_plain_model(spark, tmp_dir):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    feed = []
    for i in range(1500):
        pid = rng.choice(["busy"] * 12 + ["calm", "rare", "rare too", None])
        rating = rng.choice(["5", "5", "4", "4.5"] if i // 60 % 2 else ["1", "2", "3", "5", "oops", "10", None])
        row = list(change(i, i, rng.choice(["upsert"] * 9 + ["delete"]), 1, 0, rating, pid))
        row[3] = start + dt.timedelta(hours=i // 3 + (i // 500) * 400)  # ties, and two long silences
        feed.append(tuple(row))
    expected = plain_alerts(feed)
    assert len(expected) > 10 and any(a[3] is None for a in expected) and any(a[3] for a in expected)
    source, sink, checkpoint = (os.path.join(tmp_dir, x) for x in ("source", "sink", "checkpoint"))
    shuffled = rng.sample(feed, len(feed))
    for part in (shuffled[:900], shuffled[900:] + shuffled[:50]):  # a restart, late changes and redeliveries
        spark.createDataFrame(part, DELIVERY_SCHEMA).repartition(2).write.mode("append").parquet(source)
        alerts = streams.stream_rating_drop_alerts(spark, source, sink, checkpoint)
        alerts.collect()
    assert sorted(tuple(r) for r in alerts.collect()) == expected
    assert dict(alerts.dtypes)["closed_at"] == "timestamp_ntz"


def test_alerts_keep_their_state_in_few_partitions(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(streams, "STATE_PARTITIONS", 3)
    source, sink, checkpoint = (os.path.join(tmp_dir, x) for x in ("source", "sink", "checkpoint"))
    feed = [change(i, i, "upsert", 1 + i // 10, i % 10, "5" if i < 10 else "1", "sku") for i in range(20)]
    spark.createDataFrame(feed, DELIVERY_SCHEMA).write.parquet(source)
    alerts = streams.stream_rating_drop_alerts(spark, source, sink, checkpoint).collect()
    assert [(r.product_id, r.closed_at) for r in alerts] == [("sku", None)]
    assert len([x for x in os.listdir(os.path.join(checkpoint, "state", "0")) if x.isdigit()]) == 3
