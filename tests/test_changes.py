"""Merging the review change feed: order independence, idempotence, late changes."""

import datetime as dt
import os

from revlens.operators import changes
from revlens.operators.summary_refresh import rating_counters, summary_from_counters
from revlens.operators.cleaning import clean_reviews, load_catalogue
from revlens.operators.metrics import product_summary
from revlens.plans.deliveries import SummaryRefresher, publish_product_changes
from revlens.sources.tables import DELIVERY_SCHEMA, REVIEW_SCHEMA

from fixtures import golden_products


def review(rid, rating="5", pid="sku1", text="fine"):
    return (rid, "a1", rating, 1.0, None, 0, 0, 0, "2023-01-01", "T", text, None, None, None, None, pid, None, "Acme", None)


def change(cid, rid, op, day, hour, rating="4", pid="sku1"):
    at = dt.datetime(2024, 1, day, hour)
    if op == "delete":
        return (cid, rid, op, at) + (None,) * 18
    body = review(rid, rating, pid, f"v{cid}")
    return (cid, rid, op, at) + body[1:]


# Made-up feed: an edit, a redelivery, a new review, a delete, an unknown delete
# and an older change that arrives on a later day.
FEED = [
    change(1, 1, "upsert", 1, 9, "3"),
    change(1, 1, "upsert", 1, 9, "3"),
    change(2, 10, "upsert", 1, 10, "2", "sku2"),
    change(3, 2, "delete", 2, 8),
    change(4, 99, "delete", 2, 9),
    change(5, 10, "upsert", 3, 7, "1", "sku2"),
    change(6, 10, "upsert", 2, 23, "5", "sku2"),
]
BASE = [review(1), review(2, "4"), review(2, "4"), review(3, "oops"), (None,) * 19]


def frames(spark):
    return (
        spark.createDataFrame(BASE, REVIEW_SCHEMA),
        spark.createDataFrame(FEED, DELIVERY_SCHEMA),
    )


def state(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rules(spark, tmp_dir):
    base, feed = frames(spark)
    got = {r.review_id: r for r in changes.merge_deliveries(base, feed, os.path.join(tmp_dir, "t")).collect()}
    assert sorted(got) == [1, 3, 10]
    assert got[1].rating == "3" and got[10].rating == "1"


def test_day_by_day_equals_all_at_once_and_reapply_is_noop(spark, tmp_dir):
    base, feed = frames(spark)
    whole = state(changes.merge_deliveries(base, feed, os.path.join(tmp_dir, "whole")))
    path = os.path.join(tmp_dir, "daily")
    changes.init_review_table(base, path)
    for day in (3, 1, 2):
        changes.apply_changes(path, feed.where(f"day(delivered_at) = {day}"))
    assert state(changes.current_reviews(spark, path)) == whole
    changes.apply_changes(path, feed)
    assert state(changes.current_reviews(spark, path)) == whole


def test_refresh_matches_full_rebuild(spark, tmp_dir):
    base, feed = frames(spark)
    catalogue = load_catalogue(golden_products(spark))
    refresher = SummaryRefresher(catalogue, tmp_dir)
    refresher.start(base)
    for day in (1, 2, 3):
        got = refresher.apply(feed.where(f"day(delivered_at) = {day}"))
        table = changes.current_reviews(spark, refresher.table)
        expected = product_summary(catalogue, clean_reviews(table))
        g = {r.product_id: (round(r.avg_rating, 9), r.total_reviews) for r in got.collect()}
        e = {r.product_id: (round(r.avg_rating, 9), r.total_reviews) for r in expected.collect()}
        assert g == e


def test_empty_batch_in_a_reused_folder_changes_nothing(spark, tmp_dir):
    base, feed = frames(spark)
    catalogue = load_catalogue(golden_products(spark))
    earlier = SummaryRefresher(catalogue, tmp_dir)
    earlier.start(base)
    earlier.apply(feed.where("day(delivered_at) = 1"))
    refresher = SummaryRefresher(catalogue, tmp_dir)
    before = sorted(refresher.start(base).collect())
    assert sorted(refresher.apply(feed.where("false")).collect()) == before


def test_counters_law(spark):
    base, _ = frames(spark)
    counters = rating_counters(changes.base_reviews(base))
    catalogue = load_catalogue(golden_products(spark))
    summary = summary_from_counters(catalogue, counters)
    assert {r.product_id for r in summary.collect()} == {"sku1"}


def test_history_keeps_every_version(spark, tmp_dir):
    base, feed = frames(spark)
    history = changes.review_history(base, feed)
    found = sorted((r.review_id, r.change_id or 0, r.rating, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
                   for r in history.collect())
    assert found == [
        (1, 0, "5", None, 1), (1, 1, "3", 1, None), (2, 0, "4", None, 2), (3, 0, "oops", None, None),
        (10, 2, "2", 1, 2), (10, 5, "1", 3, None), (10, 6, "5", 2, 3),
    ]
    current = history.where("is_current").select(*REVIEW_SCHEMA.fieldNames())
    merged = changes.merge_deliveries(base, feed, os.path.join(tmp_dir, "t"))
    assert sorted(map(repr, current.collect())) == sorted(map(repr, merged.collect()))


def test_compaction_keeps_delivery_times_and_deletions(spark, tmp_dir):
    base, feed = frames(spark)
    path, small = os.path.join(tmp_dir, "full"), os.path.join(tmp_dir, "small")
    before = state(changes.merge_deliveries(base, feed, path))
    changes.compact_review_table(spark, path, small)
    assert state(changes.current_reviews(spark, small)) == before
    assert changes.stored_base(spark, small).count() == 1 and changes.stored_changes(spark, small).count() == 4
    # Made-up changes that arrive last but are older than what the table has.
    late = [change(7, 2, "upsert", 1, 1), change(8, 10, "upsert", 2, 1, "5"), change(9, 3, "upsert", 1, 1, "2")]
    for table in (path, small):
        changes.apply_changes(table, spark.createDataFrame(late, DELIVERY_SCHEMA))
    found = {r.review_id: r.rating for r in changes.current_reviews(spark, small).collect()}
    assert found == {1: "3", 3: "2", 10: "1"}
    assert state(changes.current_reviews(spark, small)) == state(changes.current_reviews(spark, path))


def ratings(summary):
    return {r.product_id: (round(r.avg_rating, 9), r.total_reviews) for r in summary.collect()}


def test_refresh_goes_on_in_a_new_process_and_after_a_failure(spark, tmp_dir, monkeypatch):
    base, feed = frames(spark)
    catalogue = load_catalogue(golden_products(spark))
    whole = SummaryRefresher(catalogue, os.path.join(tmp_dir, "whole"))
    whole.start(base)
    expected = ratings(whole.apply(feed))
    out = os.path.join(tmp_dir, "daily")
    SummaryRefresher(catalogue, out).start(base)
    SummaryRefresher(catalogue, out).apply(feed.where("day(delivered_at) = 1"))
    broken = SummaryRefresher(catalogue, out)
    monkeypatch.setattr(broken, "_publish", lambda counters: 1 / 0)
    try:
        broken.apply(feed.where("day(delivered_at) = 2"))
    except ZeroDivisionError:
        pass
    SummaryRefresher(catalogue, out).apply(feed.where("day(delivered_at) = 2"))
    assert ratings(SummaryRefresher(catalogue, out).apply(feed.where("day(delivered_at) = 3"))) == expected


def test_daily_product_changes(spark, tmp_dir):
    base, feed = frames(spark)
    catalogue = load_catalogue(golden_products(spark))
    history = changes.review_history(base, feed.where("review_id != 3"))
    for _ in range(2):  # publishing again leaves the same rows
        stored = publish_product_changes(catalogue, history, os.path.join(tmp_dir, "days"))
    found = sorted((r.delivery_day.day, r.product_id, r.action, r.avg_rating, r.total_reviews) for r in stored.collect())
    assert found == [
        (1, "sku1", "upsert", 3.5, 3), (1, "sku2", "upsert", 2.0, 1),
        (2, "sku1", "upsert", 3.0, 2), (2, "sku2", "upsert", 5.0, 1),
        (3, "sku2", "upsert", 1.0, 1),
    ]
    gone = feed.where("change_id = 2").union(spark.createDataFrame([change(9, 10, "delete", 4, 1)], DELIVERY_SCHEMA))
    publish_product_changes(catalogue, changes.review_history(base, gone).where("review_id = 10"), os.path.join(tmp_dir, "days"))
    last = spark.read.parquet(os.path.join(tmp_dir, "days")).where("delivery_day >= '2024-01-03'").collect()
    assert sorted((r.delivery_day.day, r.action, r.avg_rating, r.total_reviews) for r in last) == [(3, "upsert", 1.0, 1), (4, "delete", None, 0)]
