"""Streaming forms against their batch forms.

Each test replays a feed as micro-batch files (a few slices in arrival order,
then one far-future sentinel row so the last windows and timers close) and
compares the stream's final output with the batch job, leaving out the
sentinel's own results.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ads, behavior, logins, marketing, orders, payments, shoppers, weblog
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming import jobs, sinks

FAR = 2_000_000_000  # an epoch second far after every stored row

# One made-up sentinel record per feed; it passes each job's filters.
SENTINELS = {
    "user_behavior": (10**15, 10**15, 10**15, 1, "pv", FAR),
    "access_log": (10**15, "10.9.9.9 - - 18/05/2033:03:33:20 +0000 GET /sentinel"),
    "ad_clicks": (10**15, 10**15, 10**15, "sentinel", "sentinel", FAR),
    "marketing_events": (10**15, "sentinel", "CLICK", "sentinel", FAR * 1000),
    "login_events": (10**15, 10**15, "0.0.0.0", "success", FAR),
    "order_events": (10**15, 10**15, "create", "sentinel", FAR),
    "receipts": (10**15, "sentinel", "card", FAR),
}


@pytest.fixture()
def work(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(root, "stream-tests", uuid.uuid4().hex[:10])


def replay(spark, base, feed, folder, slices=3):
    table = read_feed(spark, base, feed)
    lo, hi = table.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // slices + 1
    for i in range(slices):
        part = table.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"slice-{i:03d}"))
    sentinel = spark.createDataFrame([SENTINELS[feed]], FEED_SCHEMAS[feed])
    sentinel.coalesce(1).write.parquet(os.path.join(folder, f"slice-{slices:03d}"))
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFilesPerTrigger", 1)
        .parquet(os.path.join(folder, "slice-*"))
    )


def run(query):
    query.awaitTermination()
    assert query.exception() is None, query.exception()


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def same(a, b):
    cols = b.columns
    x = sorted((tuple(r) for r in a.select(*cols).collect()), key=_key)
    y = sorted((tuple(r) for r in b.collect()), key=_key)
    assert len(x) == len(y), (len(x), len(y))
    assert x == y


def appended(spark, stream, work):
    out = os.path.join(work, "out")
    run(sinks.write_append(stream, out, os.path.join(work, "ckpt")))
    return spark.read.parquet(out)


def test_hourly_page_views(spark, sf_small, work):
    raw = replay(spark, sf_small, "user_behavior", os.path.join(work, "in"))
    got = appended(spark, jobs.hourly_page_views_stream(raw), work).where(F.col("window_end") < FAR)
    same(got, behavior.page_view_counts(spark, sf_small))


def test_hourly_visitors(spark, sf_small, work):
    raw = replay(spark, sf_small, "user_behavior", os.path.join(work, "in"))
    got = appended(spark, jobs.hourly_visitors_stream(raw), work).where(F.col("window_end") < FAR)
    same(got, behavior.unique_visitors(spark, sf_small))


def test_user_sessions(spark, sf_small, work):
    raw = replay(spark, sf_small, "user_behavior", os.path.join(work, "in"))
    got = appended(spark, jobs.user_sessions_stream(raw), work).where(F.col("start_s") < FAR)
    same(got, shoppers.user_sessions(spark, sf_small))


def test_bitmap_visitors_upserted(spark, sf_small, work):
    raw = replay(spark, sf_small, "user_behavior", os.path.join(work, "in"))
    table = os.path.join(work, "latest")
    run(sinks.upsert_latest(jobs.bitmap_visitors_stream(raw), table, ["window_end"], os.path.join(work, "ckpt")))
    got = sinks.read_latest(spark, table, ["window_end"]).where(F.col("window_end") < FAR)
    same(got, behavior.bitmap_visitors(spark, sf_small))


def test_hot_items_ranked_per_batch(spark, sf_small, work):
    raw = replay(spark, sf_small, "user_behavior", os.path.join(work, "in"))
    out = os.path.join(work, "out")
    run(jobs.start_ranked_job(jobs.item_counts_stream(raw), jobs.rank_items, jobs.item_report, out,
                              os.path.join(work, "ckpt")))
    got = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "ranking"))
    same(got.where(F.col("window_end") < FAR), behavior.hot_items(spark, sf_small))
    reports = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "reports"))
    same(reports.where(F.col("window_end") < FAR), behavior.hot_items_report(spark, sf_small))


@pytest.mark.parametrize("slices", [1, 4])
def test_url_rankings_with_late_lines(spark, sf_small, work, slices):
    lines = replay(spark, sf_small, "access_log", os.path.join(work, "in"), slices)
    run(jobs.start_url_rankings(lines, work, os.path.join(work, "ckpt")))
    same(jobs.url_rankings(spark, work).read().where(F.col("window_end") < FAR), weblog.hot_urls(spark, sf_small))
    bad = spark.read.parquet(os.path.join(work, "quarantine")).drop("batch_id")
    same(bad, weblog.access_log_rejects(spark, sf_small))


@pytest.mark.parametrize("job", [marketing.marketing_by_channel, marketing.marketing_total])
def test_marketing_counts(spark, sf_small, work, job):
    raw = replay(spark, sf_small, "marketing_events", os.path.join(work, "in"))
    run(jobs.start_marketing_counts(raw, work, os.path.join(work, "ckpt"), job is marketing.marketing_by_channel))
    got = jobs.marketing_windows(spark, work).read()
    same(got.where(F.col("window_end") < FAR * 1000), job(spark, sf_small))


def test_click_cap_feeds_two_outputs(spark, odd_dir, work):
    sinks.use_rocksdb_state(spark)
    raw = replay(spark, odd_dir, "ad_clicks", os.path.join(work, "in"), slices=2)
    run(jobs.start_click_cap(raw, work, os.path.join(work, "ckpt")))
    got = jobs.province_windows(spark, work).read().where(F.col("window_end") < FAR)
    same(got, ads.ad_clicks_by_province(spark, odd_dir))
    same(spark.read.parquet(os.path.join(work, "warnings")).drop("batch_id"), ads.ad_blacklist_warnings(spark, odd_dir))


def test_login_pairs(spark, sf_small, work):
    sinks.use_rocksdb_state(spark)
    raw = replay(spark, sf_small, "login_events", os.path.join(work, "in"))
    same(appended(spark, jobs.login_pairs_stream(raw), work), logins.login_fail_alerts(spark, sf_small))


def test_login_pattern(spark, sf_small, work):
    sinks.use_rocksdb_state(spark)
    raw = replay(spark, sf_small, "login_events", os.path.join(work, "in"), slices=1)
    same(appended(spark, jobs.login_pattern_stream(raw), work), logins.login_fail_pattern_alerts(spark, sf_small))


def test_order_pattern(spark, sf_small, work):
    sinks.use_rocksdb_state(spark)
    raw = replay(spark, sf_small, "order_events", os.path.join(work, "in"), slices=1)
    got = appended(spark, jobs.order_pattern_stream(raw), work).where(F.col("order_id") != 10**15)
    same(got, orders.order_timeouts(spark, sf_small))


def test_order_status_single_batch_equals_batch(spark, sf_small, work):
    sinks.use_rocksdb_state(spark)
    raw = replay(spark, sf_small, "order_events", os.path.join(work, "in"), slices=1)
    got = appended(spark, jobs.order_status_stream(raw), work).where(F.col("order_id") != 10**15)
    same(got, orders.order_status(spark, sf_small))


def test_tx_matches_and_reconcile(spark, sf_small, work):
    o = replay(spark, sf_small, "order_events", os.path.join(work, "o"), slices=1)
    r = replay(spark, sf_small, "receipts", os.path.join(work, "r"), slices=1)
    got = appended(spark, jobs.tx_matches_stream(o, r), work).where(F.col("tx_id") != "sentinel")
    same(got, payments.tx_matches(spark, sf_small))
    o2 = replay(spark, sf_small, "order_events", os.path.join(work, "o2"), slices=1)
    r2 = replay(spark, sf_small, "receipts", os.path.join(work, "r2"), slices=1)
    out = os.path.join(work, "rec")
    run(sinks.write_append(jobs.tx_reconcile_stream(o2, r2), out, os.path.join(work, "ckpt2")))
    got = spark.read.parquet(out).where(F.col("tx_id") != "sentinel")
    same(got, payments.tx_reconcile(spark, sf_small))


def test_restart_from_checkpoint_counts_once(spark, sf_small, work):
    """Stop after part of the input, add the rest, resume: same as one run."""
    table = read_feed(spark, sf_small, "user_behavior")
    median = table.approxQuantile("seq", [0.5], 0.0)[0]
    folder = os.path.join(work, "in")
    table.where(F.col("seq") < median).coalesce(1).write.parquet(os.path.join(folder, "slice-000"))
    source = spark.readStream.schema(FEED_SCHEMAS["user_behavior"]).option("maxFilesPerTrigger", 1)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run(sinks.write_append(jobs.hourly_page_views_stream(source.parquet(os.path.join(folder, "slice-*"))), out, ckpt))
    table.where(F.col("seq") >= median).coalesce(1).write.parquet(os.path.join(folder, "slice-001"))
    sentinel = spark.createDataFrame([SENTINELS["user_behavior"]], FEED_SCHEMAS["user_behavior"])
    sentinel.coalesce(1).write.parquet(os.path.join(folder, "slice-002"))
    run(sinks.write_append(jobs.hourly_page_views_stream(source.parquet(os.path.join(folder, "slice-*"))), out, ckpt))
    got = spark.read.parquet(out).where(F.col("window_end") < FAR)
    same(got, behavior.page_view_counts(spark, sf_small))
