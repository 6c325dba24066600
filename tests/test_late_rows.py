"""Streams over small feeds made up for the tests, cut into several batches.

Each batch is one file; the rows are chosen so that state, timers and late rows
matter.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.plans.landing import FEEDS, land_feeds, rejected_records
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming import jobs, sinks

DAY = 86_400
T = 20_000 * DAY


@pytest.fixture()
def work(spark):
    sinks.use_rocksdb_state(spark)
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "late-tests", uuid.uuid4().hex[:10])


def batches(spark, work, schema, *parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(work, "in", f"part-{i:02d}"))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    return source.parquet(os.path.join(work, "in", "part-*"))


def result(spark, stream, work):
    query = sinks.write_append(stream, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    query.awaitTermination()
    assert query.exception() is None
    return [tuple(r) for r in spark.read.parquet(os.path.join(work, "out")).collect()]


def test_equal_offsets_of_two_partitions_are_two_records(spark, work):
    schema = "partition int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMAS["user_behavior"].fields
    )
    rows = [(0, 1, 7, 1, 1, "pv", T), (1, 1, 8, 1, 1, "pv", T), (1, 1, 8, 1, 1, "pv", T)]
    got = result(spark, jobs.behavior_records_stream(batches(spark, work, schema, rows)), work)
    assert sorted(r[2] for r in got) == [7, 8]


def test_late_click_of_the_day_before_keeps_todays_count(spark, work):
    click = lambda seq, t: (seq, 1, 1, "p", "c", t)
    raw = batches(
        spark, work, FEED_SCHEMAS["ad_clicks"],
        [click(1, T + 10), click(2, T + 20)], [click(3, T - 60)], [click(4, T + 30), click(5, T + 40)],
    )
    got = result(spark, jobs.capped_clicks_stream(raw, max_count=2), work)
    assert sorted((r[0], r[-1]) for r in got) == [(1, False), (2, False), (3, False), (4, True)]


def test_wall_clock_cap_ends_and_counts_over_batches(spark, work):
    click = lambda seq, t: (seq, 1, 1, "p", "c", t)
    raw = batches(spark, work, FEED_SCHEMAS["ad_clicks"], [click(1, T), click(2, T)], [click(3, T + 2 * DAY)])
    got = result(spark, jobs.capped_clicks_stream(raw, max_count=1, reset="wall_clock"), work)
    assert len(got) in (2, 3)  # three where midnight falls between the two batches


def test_late_marketing_row_counts(spark, work):
    row = lambda seq, t: (seq, "u", "CLICK", "c", t * 1000)
    raw = batches(spark, work, FEED_SCHEMAS["marketing_events"], [row(1, T)], [row(2, T - 1800)], [row(3, T + DAY)])
    jobs.start_marketing_counts(raw, work, os.path.join(work, "ckpt"), by_channel=False).awaitTermination()
    got = jobs.marketing_windows(spark, work).read().where(F.col("window_end") <= (T + 3600) * 1000)
    assert got.agg(F.sum("cnt")).first()[0] == 720


def order(seq, number, kind, t):
    return (seq, number, kind, "", t)


def test_order_status_over_batches(spark, work):
    raw = batches(
        spark, work, FEED_SCHEMAS["order_events"],
        [order(1, 1, "create", T), order(2, 2, "pay", T), order(3, 3, "create", T)],
        [order(4, 1, "pay", T + 5), order(5, 2, "create", T - 5), order(6, 9, "create", T + 1000)],
        [order(7, 9, "create", T + 1001)],
        [order(8, 3, "pay", T + 1100), order(9, 3, "pay", T + 1100)],
    )
    got = {(r[0], r[1]) for r in result(spark, jobs.order_status_stream(raw), work)}
    assert got == {
        (1, "payed successfully"), (2, "payed successfully"),
        (3, "order timeout"), (3, "already payed but not found create"),
    }


def test_order_pattern_takes_a_pay_that_arrives_first(spark, work):
    raw = batches(
        spark, work, FEED_SCHEMAS["order_events"],
        [order(1, 1, "pay", T + 10), order(2, 2, "create", T), order(3, 4, "pay", T)],
        [order(4, 1, "create", T), order(5, 2, "pay", T + 900)],
        [order(6, 9, "create", T + DAY)], [order(7, 9, "create", T + DAY + 1)],
    )
    got = result(spark, jobs.order_pattern_stream(raw), work)
    assert sorted(r[:2] for r in got) == [(1, "pay Success"), (2, "timeout")]


def test_landing_keeps_every_record_once(spark, odd_dir, work):
    for _ in range(2):
        land_feeds(spark, odd_dir, work)
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantine.count() == rejected_records(spark, odd_dir).count()
    for feed in FEEDS:
        stored = spark.read.parquet(os.path.join(work, feed)).select("seq")
        landed = stored.union(quarantine.where(F.col("feed") == feed).select("seq"))
        source = read_feed(spark, odd_dir, feed).select("seq").distinct()
        assert landed.distinct().exceptAll(source).isEmpty() and source.exceptAll(landed).isEmpty()
        assert stored.join(quarantine.where(F.col("feed") == feed), "seq").isEmpty()
