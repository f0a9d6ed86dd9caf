"""Streaming jobs over a landing folder of delivery files."""

import os
import time

import pytest

from revlens.operators import changes
from revlens.sources.tables import DELIVERY_SCHEMA, REVIEW_SCHEMA
from revlens.streaming import deliveries as streams

from test_changes import FEED, BASE, change


def land(spark, rows, folder, start=0):
    """Write each day's rows as its own file, oldest modified first."""
    os.makedirs(folder, exist_ok=True)
    days = sorted({r[3].date() for r in rows})
    for i, day in enumerate(days):
        part = [r for r in rows if r[3].date() == day]
        target = os.path.join(folder, f"day={start + i:03d}")
        spark.createDataFrame(part, DELIVERY_SCHEMA).coalesce(1).write.parquet(target)
        stamp = time.time() - 1000 + start + i
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (stamp, stamp))


def test_dedupe_across_restarts(spark, tmp_dir):
    src, sink, ck = (os.path.join(tmp_dir, x) for x in ("src", "sink", "ck"))
    land(spark, FEED[:3], src)
    streams.stream_dedupe_deliveries(spark, src, sink, ck)
    land(spark, FEED[3:] + [FEED[0]], src, start=10)
    out = streams.stream_dedupe_deliveries(spark, src, sink, ck)
    assert sorted(r.change_id for r in out.collect()) == [1, 2, 3, 4, 5, 6]
    assert out.schema == DELIVERY_SCHEMA
    assert {r.change_id: r.delivered_at for r in out.collect()} == {r[0]: r[3] for r in FEED}


def test_dedupe_state_does_not_follow_the_shuffle_partitions(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(streams, "STATE_PARTITIONS", 3)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    src, sink, ck = (os.path.join(tmp_dir, x) for x in ("src", "sink", "ck"))
    land(spark, FEED, src)
    out = streams.stream_dedupe_deliveries(spark, src, sink, ck)
    assert sorted(r.change_id for r in out.collect()) == [1, 2, 3, 4, 5, 6]
    stores = [x for x in os.listdir(os.path.join(ck, "state", "0")) if x.isdigit()]
    assert len(stores) == 3 < int(partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_daily_counts_lateness(spark, tmp_dir):
    # Made-up feed: day 1 sets the newest date; on day 2 a change 8 days older is late,
    # one exactly 7 days older still counts.
    def upsert(cid, rid, day, sub):
        row = list(change(cid, rid, "upsert", day, 9))
        row[11] = sub
        return tuple(row)

    rows = [
        upsert(1, 1, 1, "2024-01-10"),
        upsert(2, 2, 2, "2024-01-02"),
        upsert(3, 3, 2, "2024-01-03"),
        upsert(4, 3, 2, "2024-01-03"),
        upsert(5, 4, 2, "not a date"),
    ]
    src, sink, ck = (os.path.join(tmp_dir, x) for x in ("src", "sink", "ck"))
    land(spark, rows, src)
    out = {(r.product_id, str(r.submission_date)): r.new_reviews for r in
           streams.stream_daily_review_counts(spark, src, sink, ck).collect()}
    assert out == {("sku1", "2024-01-10"): 1, ("sku1", "2024-01-03"): 1}
    again = streams.stream_daily_review_counts(spark, src, sink, ck)
    assert again.count() == 2


def test_daily_counts_do_not_depend_on_files(spark, tmp_dir):
    whole, split = (os.path.join(tmp_dir, x) for x in ("whole", "split"))
    spark.createDataFrame(FEED, DELIVERY_SCHEMA).coalesce(1).write.parquet(whole)
    spark.createDataFrame(FEED, DELIVERY_SCHEMA).repartition(5).write.parquet(split)
    counts = [
        sorted(streams.stream_daily_review_counts(spark, source, f"{source}-out", f"{source}-ck").collect())
        for source in (whole, split)
    ]
    assert counts[0] == counts[1] != []


def test_stopped_batch_is_replayed(spark, tmp_dir, monkeypatch):
    base = spark.createDataFrame(BASE, REVIEW_SCHEMA)
    feed = spark.createDataFrame(FEED, DELIVERY_SCHEMA)
    expected = sorted(map(repr, changes.merge_deliveries(base, feed, os.path.join(tmp_dir, "b")).collect()))
    src, table, ck = (os.path.join(tmp_dir, x) for x in ("src", "table", "ck"))
    land(spark, FEED, src)
    changes.init_review_table(base, table)
    apply = changes.apply_changes

    def stop_after_writing(path, batch):
        apply(path, batch)
        raise RuntimeError("stopped")

    monkeypatch.setattr(changes, "apply_changes", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_review_deliveries(spark, src, table, ck)
    monkeypatch.setattr(changes, "apply_changes", apply)
    got = streams.stream_review_deliveries(spark, src, table, ck)
    assert sorted(map(repr, got.collect())) == expected


def test_stream_merge_equals_batch_merge(spark, tmp_dir):
    base = spark.createDataFrame(BASE, REVIEW_SCHEMA)
    feed = spark.createDataFrame(FEED, DELIVERY_SCHEMA)
    expected = sorted(tuple(r) for r in changes.merge_deliveries(base, feed, os.path.join(tmp_dir, "b")).collect())
    src, table, ck = (os.path.join(tmp_dir, x) for x in ("src", "table", "ck"))
    land(spark, FEED, src)
    changes.init_review_table(base, table)
    got = streams.stream_review_deliveries(spark, src, table, ck)
    assert sorted(tuple(r) for r in got.collect()) == expected
