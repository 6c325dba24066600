"""Streams that decide once, or state anew, against their batch forms: over several slices, late
rows included, and stopped and resumed in between."""

import os

from pyspark.sql import functions as F

from eventlens.plans import logins, orders
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming import jobs, sinks
from tests.conftest import data_dir
from tests.test_streams import FAR, SENTINELS, run, same, work

__all__ = ["work"]


def resumed(spark, base, feed, folder, start, slices=4):
    """Start the job anew for every slice of a feed; the last slice moves time past all deadlines."""
    sinks.use_rocksdb_state(spark)
    table = read_feed(spark, base, feed)
    cuts = [float("-inf"), *table.approxQuantile("seq", [i / slices for i in range(1, slices)], 0.001), float("inf")]
    parts = [table.where((F.col("seq") > a) & (F.col("seq") <= b)) for a, b in zip(cuts, cuts[1:])]
    parts.append(spark.createDataFrame([SENTINELS[feed]], FEED_SCHEMAS[feed]))
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, "in", f"slice-{i:03d}"))
        run(start(spark.readStream.schema(FEED_SCHEMAS[feed]).parquet(os.path.join(folder, "in", "slice-*"))))


def test_bursts(spark, sf_small, work):
    start = lambda raw: sinks.write_append(jobs.login_bursts_stream(raw), f"{work}/out", f"{work}/ckpt")
    resumed(spark, sf_small, "login_events", work, start)
    same(spark.read.parquet(f"{work}/out"), logins.login_fail_bursts(spark, sf_small))


def test_takeovers(spark, work):
    base = data_dir("sf0.01")  # the smaller tables hold no takeover
    start = lambda raw: sinks.write_append(jobs.account_takeovers_stream(raw), f"{work}/out", f"{work}/ckpt")
    resumed(spark, base, "login_events", work, start, slices=2)
    got = spark.read.parquet(f"{work}/out")
    assert got.count() > 0
    same(got, logins.account_takeovers(spark, base))


def test_takeover_needs_alerts_and_a_new_address(spark, work):
    sinks.use_rocksdb_state(spark)
    # Made-up attempts: (seconds, event, address), dealt to two runs.
    attempts = [
        (10, "success", "a"), (20, "fail", "b"), (21, "fail", "b"), (22, "success", "a"),  # a known address
        (30, "success", "c"),  # no alert since the success before
        (40, "fail", "d"), (41, "fail", "d"), (42, "fail", "d"), (50, "success", None), (51, "success", "e"),  # ended by a null address
        (60, "fail", "f"), (61, None, "f"), (61, "fail", "f"), (62, "fail", "f"), (70, "success", "f"),
    ]
    rows = [(i, 1, ip, event, t) for i, (t, event, ip) in enumerate(attempts)]
    for i, part in enumerate([rows[0::2], rows[1::2], [SENTINELS["login_events"]]]):
        spark.createDataFrame(part, FEED_SCHEMAS["login_events"]).coalesce(1).write.parquet(f"{work}/in/slice-{i}")
        raw = spark.readStream.schema(FEED_SCHEMAS["login_events"]).parquet(f"{work}/in/slice-*")
        run(sinks.write_append(jobs.account_takeovers_stream(raw), f"{work}/out", f"{work}/ckpt"))
    assert [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()] == [(1, 14, 70, "f", 1)]


def test_deadlines(spark, sf_small, work):
    start = lambda raw: sinks.write_append(jobs.order_deadlines_stream(raw), f"{work}/out", f"{work}/ckpt")
    resumed(spark, sf_small, "order_events", work, start)
    same(spark.read.parquet(f"{work}/out").where("order_id <> 1000000000000000"), orders.order_deadline_check(spark, sf_small))


def test_order_table_with_late_pays(spark, sf_small, work):
    start = lambda raw: sinks.upsert_latest(
        jobs.order_outcomes_stream(raw), f"{work}/out", ["order_id"], f"{work}/ckpt", output_mode="append"
    )
    resumed(spark, sf_small, "order_events", work, start)
    got = sinks.read_latest(spark, f"{work}/out", ["order_id"]).where("order_id <> 1000000000000000")
    assert got.where("msg = 'payed but already timeout'").count() > 0
    same(got, orders.order_status(spark, sf_small))


def test_click_counts_leave_the_state(spark, work):
    sinks.use_rocksdb_state(spark)
    days = [[(i, 1, 1, "a", "b", 86_400 * 5 + i) for i in range(102)], [(200, 2, 2, "a", "b", 86_400 * 9)], [(201, 3, 3, "a", "b", FAR)]]
    for i, rows in enumerate(days):
        spark.createDataFrame(rows, FEED_SCHEMAS["ad_clicks"]).coalesce(1).write.parquet(f"{work}/in/slice-{i}")
        raw = spark.readStream.schema(FEED_SCHEMAS["ad_clicks"]).parquet(f"{work}/in/slice-*")
        run(sinks.write_append(jobs.capped_clicks_stream(raw), f"{work}/out", f"{work}/ckpt"))
    got = spark.read.parquet(f"{work}/out").groupBy("user_id", "warning").count().collect()
    assert {(r.user_id, r.warning): r["count"] for r in got} == {(1, False): 100, (1, True): 1, (2, False): 1, (3, False): 1}
    state = spark.read.format("statestore").option("stateVarName", "counts").load(f"{work}/ckpt")
    assert [r.user_id for r in state.select("key.user_id").distinct().collect()] == [3]
