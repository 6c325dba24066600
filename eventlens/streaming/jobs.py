"""Structured Streaming forms of the jobs.

Builders take raw feed streams (any source with the feed's columns) and return
streaming DataFrames; ``start_*`` functions wire a builder to its sinks and a
checkpoint so the job resumes after a stop.  Event time is ``ts``, derived
from the epoch columns; watermarks are never zero, because row-level state
drops rows equal to the watermark.

Sliding windows are counted from stored panes (:mod:`eventlens.streaming.window_table`),
so no row is copied to the windows that hold it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import bitmap_offset, floor_div, is_exactly, stripped
from eventlens.operators.ingest import parse_access_log
from eventlens.operators.ranking import contenders, leaderboard_text, top_n
from eventlens.operators.windows import tumbling_end
from eventlens.plans.shoppers import IDLE, session_records, sessions_of
from eventlens.streaming import sinks
from eventlens.streaming.stateful import (
    ALERT_OUTPUT,
    BURST_OUTPUT,
    CLICK_OUTPUT,
    DEADLINE_OUTPUT,
    ORDER_OUTPUT,
    PATTERN_OUTPUT,
    TAKEOVER_OUTPUT,
    ClickCapProcessor,
    LoginBurstProcessor,
    LoginPairProcessor,
    LoginPatternProcessor,
    OrderDeadlineProcessor,
    OrderOutcomeProcessor,
    OrderPatternProcessor,
    OrderStatuses,
    SingleSlotReconciliation,
    TakeoverProcessor,
)
from eventlens.streaming.window_table import WindowTable

# How late the feeds deliver rows that still count (``late_arrivals`` measures it).
LATE_BEHAVIOR = 3 * 3600
LATE_CLICKS = "2 hours"
LATE_PAYMENTS = "1 minute"
# Rows up to five seconds out of order are put back; a row equal to the watermark is late.
LATE_LOGINS = "5001 milliseconds"
# Bursts and deadlines are decided once, so they wait for nearly all late rows.
LATE_ATTEMPTS = "601 seconds"


def record_keys(df: DataFrame) -> list[str]:
    """What identifies a record: offsets of a topic repeat in every partition."""
    return ["partition", "seq"] if "partition" in df.columns else ["seq"]


def _seconds(col: str = "epoch_s") -> Column:
    return F.timestamp_seconds(F.col(col))


# ---------------------------------------------------------------- behavior

def page_view_stream(raw: DataFrame, delay: int = LATE_BEHAVIOR) -> DataFrame:
    views = raw.where(is_exactly("behavior", "pv") & F.col("epoch_s").isNotNull())
    views = views.withColumn("ts", _seconds()).withWatermark("ts", f"{delay} seconds")
    return views.dropDuplicatesWithinWatermark(record_keys(raw)).select("seq", "user_id", "item_id", "category_id", "epoch_s", "ts")


def behavior_records_stream(raw: DataFrame, retention: str = "1 hour") -> DataFrame:
    """Exactly-once landing: drop a record's redelivered copies that arrive
    within ``retention`` of it (arrival time), then forget it."""
    arrived = raw.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", retention)
    return arrived.dropDuplicatesWithinWatermark(record_keys(raw)).drop("_arrival")


def user_sessions_stream(raw: DataFrame, idle: int = IDLE, delay: int = LATE_BEHAVIOR) -> DataFrame:
    """Finished visits, each emitted once no row up to ``delay`` seconds late can extend it."""
    records = session_records(raw).withWatermark("ts", f"{delay} seconds")
    return sessions_of(records.dropDuplicatesWithinWatermark(["seq"]), idle)


def hourly_page_views_stream(raw: DataFrame, delay: int = LATE_BEHAVIOR) -> DataFrame:
    views = page_view_stream(raw, delay)
    return views.groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("pv")).select(
        F.unix_seconds(F.col("window.end")).alias("window_end"), "pv"
    )


def hourly_visitors_stream(raw: DataFrame, delay: int = LATE_BEHAVIOR) -> DataFrame:
    views = raw.where(
        is_exactly("behavior", "pv") & F.col("epoch_s").isNotNull() & F.col("user_id").isNotNull()
    )
    hours = views.select(F.timestamp_seconds(tumbling_end("epoch_s", 3600)).alias("hour_ts"), "user_id")
    firsts = hours.withWatermark("hour_ts", f"{3600 + delay} seconds").dropDuplicates(["hour_ts", "user_id"])
    return firsts.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("uv")).select(
        F.unix_seconds("hour_ts").alias("window_end"), "uv"
    )


def bitmap_visitors_stream(raw: DataFrame, delay: int = LATE_BEHAVIOR, bits: int = 1 << 29) -> DataFrame:
    """Update-mode distinct bitmap offsets per hour (emitted after every batch)."""
    views = raw.where(
        is_exactly("behavior", "pv") & F.col("epoch_s").isNotNull() & F.col("user_id").isNotNull()
    )
    offs = views.select(
        F.timestamp_seconds(tumbling_end("epoch_s", 3600)).alias("hour_ts"),
        bitmap_offset("user_id", bits).alias("off"),
    )
    firsts = offs.withWatermark("hour_ts", f"{3600 + delay} seconds").dropDuplicates(["hour_ts", "off"])
    return firsts.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("uv")).select(
        F.unix_seconds("hour_ts").alias("window_end"), "uv"
    )


def item_counts_stream(raw: DataFrame, delay: int = LATE_BEHAVIOR) -> DataFrame:
    """Sliding item view counts, emitted once each window is final.

    Deduplication already owns the watermark on ``ts``, so the twelve windows
    per view use ``window()`` on that same column."""
    views = page_view_stream(raw, delay)
    counts = views.groupBy(F.window("ts", "1 hour", "5 minutes"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select(F.unix_seconds(F.col("window.end")).alias("window_end"), "item_id", "cnt")


def rank_items(counts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(counts, n, tie_cols=["item_id"])
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "cnt")


def item_report(ranked: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("No"), F.col("rank").cast("string"), F.lit(":商品ID="), F.col("item_id").cast("string"),
        F.lit("浏览量="), F.col("cnt").cast("string"), F.lit("\n"),
    )
    return leaderboard_text(ranked, line, 43)


# ---------------------------------------------------------------- access log

def hits_stream(lines: DataFrame) -> DataFrame:
    parsed = parse_access_log(lines)
    return parsed.select("seq", "line", "reason", F.get(F.col("_tok"), 6).alias("url"), "epoch_s")


def rank_urls(counts: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n(counts, n, tie_cols=["url"])
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "cnt")


def url_report(ranked: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("NO"), F.col("rank").cast("string"), F.lit(":URL= "), F.col("url"),
        F.lit("\t访问量= "), F.col("cnt").cast("string"), F.lit("\n"),
    )
    return leaderboard_text(ranked, line, 44)


# ---------------------------------------------------------------- marketing

def marketing_actions(raw: DataFrame, by_channel: bool = True) -> DataFrame:
    """Actions that count, with their ``time`` in milliseconds."""
    known = F.col("behavior").isNotNull() & (F.col("behavior") != "UNINSTALL")
    if by_channel:
        return raw.where(known & F.col("channel").isNotNull()).select(F.col("epoch_ms").alias("time"), "channel", "behavior")
    return raw.where(known).select(
        F.col("epoch_ms").alias("time"), F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior")
    )


# ---------------------------------------------------------------- ads

def capped_clicks_stream(
    raw: DataFrame, max_count: int = 100, reset: str = "event_day", delay: str = LATE_CLICKS
) -> DataFrame:
    """Passing clicks and warning rows (``warning`` true) of the per-day cap.

    ``reset="event_day"`` counts per UTC day of the click's own time, so replays
    repeat; ``reset="wall_clock"`` counts per UTC day on which the click is processed.
    """
    second = F.unix_seconds(F.current_timestamp()) if reset == "wall_clock" else F.col("epoch_s")
    known = F.col("user_id").isNotNull() & F.col("ad_id").isNotNull() & F.col("epoch_s").isNotNull()
    clicks = (
        raw.where(known).withColumn("period", floor_div(second, 86_400)).withColumn("ts", _seconds())
        .withWatermark("ts", delay)
    )
    return clicks.groupBy("user_id", "ad_id").transformWithStateInPandas(
        ClickCapProcessor(max_count),
        CLICK_OUTPUT,
        "append",
        "EventTime",
        eventTimeColumnName="ts",
    )


def click_warnings(capped: DataFrame, max_count: int = 100) -> DataFrame:
    return capped.where("warning").select(
        "user_id", "ad_id", F.floor(F.col("epoch_s") / 86400).alias("day"), "seq", "epoch_s",
        F.lit(f"Click over maxCount{max_count}times today").alias("msg"),
    )


# ---------------------------------------------------------------- logins

def _attempts(raw: DataFrame, *more: Column | str) -> DataFrame:
    return raw.where(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull()).select(
        "seq", "user_id", "epoch_s", is_exactly("event_type", "fail").alias("is_fail"),
        _seconds().alias("ts"), *more,
    )


def login_pairs_stream(raw: DataFrame, within: int = 2) -> DataFrame:
    """Arrival-order alerts; no watermark, late rows are processed like others."""
    return _attempts(raw).groupBy("user_id").transformWithStateInPandas(
        LoginPairProcessor(within), ALERT_OUTPUT, "append", "None"
    )


def login_pattern_stream(raw: DataFrame, within: int = 2, delay: str = LATE_LOGINS) -> DataFrame:
    """Event-time alerts; rows up to ``delay`` out of order are put back in order."""
    return (
        _attempts(raw).withWatermark("ts", delay).groupBy("user_id").transformWithStateInPandas(
            LoginPatternProcessor(within), ALERT_OUTPUT, "append", "EventTime"
        )
    )


def login_bursts_stream(raw: DataFrame, within: int = 2, delay: str = LATE_ATTEMPTS) -> DataFrame:
    """Failure bursts, each decided once ``delay`` after its end."""
    return (
        _attempts(raw).withWatermark("ts", delay).groupBy("user_id").transformWithStateInPandas(
            LoginBurstProcessor(within), BURST_OUTPUT, "append", "EventTime"
        )
    )


def account_takeovers_stream(raw: DataFrame, within: int = 2, delay: str = LATE_ATTEMPTS) -> DataFrame:
    """Suspected takeovers, each reported once ``delay`` after the login."""
    attempts = _attempts(raw, is_exactly("event_type", "success").alias("is_success"), "ip")
    return attempts.withWatermark("ts", delay).groupBy("user_id").transformWithStateInPandas(
        TakeoverProcessor(within), TAKEOVER_OUTPUT, "append", "EventTime"
    )


# ---------------------------------------------------------------- orders

def _order_rows(raw: DataFrame, delay: str) -> DataFrame:
    return (
        raw.where(F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull())
        .select("seq", "order_id", stripped("event_type").alias("event_type"), "epoch_s", _seconds().alias("ts"))
        .where(F.col("event_type").isin("create", "pay"))
        .withWatermark("ts", delay)
    )


def order_status_stream(raw: DataFrame, timeout: int = 900, delay: str = LATE_PAYMENTS) -> DataFrame:
    return OrderStatuses(timeout).results(_order_rows(raw, delay))


def order_outcomes_stream(raw: DataFrame, timeout: int = 900, delay: str = LATE_PAYMENTS) -> DataFrame:
    """Status changes per order; the latest one of an order is its status in the batch job."""
    return _order_rows(raw, delay).groupBy("order_id").transformWithStateInPandas(
        OrderOutcomeProcessor(timeout), ORDER_OUTPUT, "append", "EventTime"
    )


def order_deadlines_stream(raw: DataFrame, timeout: int = 900, delay: str = LATE_PAYMENTS) -> DataFrame:
    """One decision per order at its deadline."""
    return _order_rows(raw, delay).groupBy("order_id").transformWithStateInPandas(
        OrderDeadlineProcessor(timeout), DEADLINE_OUTPUT, "append", "EventTime"
    )


def order_pattern_stream(raw: DataFrame, timeout: int = 900, delay: str = LATE_PAYMENTS) -> DataFrame:
    return _order_rows(raw, delay).groupBy("order_id").transformWithStateInPandas(
        OrderPatternProcessor(timeout), PATTERN_OUTPUT, "append", "EventTime"
    )


# ---------------------------------------------------------------- payments

def _pays(orders: DataFrame, delay: str) -> DataFrame:
    return (
        orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .select(F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("epoch_s").alias("pay_s"),
                _seconds().alias("pay_ts"))
        .withWatermark("pay_ts", delay)
    )


def _receipts(receipts: DataFrame, delay: str) -> DataFrame:
    return receipts.select(
        F.col("seq").alias("receipt_seq"), F.col("tx_id").alias("r_tx_id"), "pay_channel",
        F.col("epoch_s").alias("receipt_s"), _seconds().alias("receipt_ts"),
    ).withWatermark("receipt_ts", delay)


def _band(p: DataFrame, r: DataFrame, tolerance: int):
    return (p["tx_id"] == r["r_tx_id"]) & r["receipt_ts"].between(
        p["pay_ts"] - F.expr(f"INTERVAL {tolerance} SECONDS"),
        p["pay_ts"] + F.expr(f"INTERVAL {tolerance} SECONDS"),
    )


def tx_matches_stream(orders: DataFrame, receipts: DataFrame, tolerance: int = 5, delay: str = LATE_PAYMENTS) -> DataFrame:
    p, r = _pays(orders, delay), _receipts(receipts, delay)
    return p.join(r, _band(p, r, tolerance), "inner").select(
        "tx_id", "order_id", "pay_s", "pay_seq", "pay_channel", "receipt_s", "receipt_seq"
    )


def tx_reconcile_stream(orders: DataFrame, receipts: DataFrame, tolerance: int = 5, delay: str = LATE_PAYMENTS) -> DataFrame:
    """Stream-stream full outer band join; a side's unmatched rows are emitted
    once the other side's watermark rules out a partner."""
    p, r = _pays(orders, delay), _receipts(receipts, delay)
    joined = p.join(r, _band(p, r, tolerance), "full_outer")
    status = (
        F.when(F.col("pay_seq").isNull(), F.lit("unmatchedReceipts"))
        .when(F.col("receipt_seq").isNull(), F.lit("unmatchedPays"))
        .otherwise(F.lit("matched"))
    )
    return joined.select(
        F.coalesce(F.col("tx_id"), F.col("r_tx_id")).alias("tx_id"),
        "order_id", "pay_s", "pay_seq", "pay_channel", "receipt_s", "receipt_seq", status.alias("status"),
    )


def tx_single_slot_stream(orders: DataFrame, receipts: DataFrame, flush: int = 5, delay: str = LATE_PAYMENTS) -> DataFrame:
    pays = orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        F.lit("pay").alias("side"), "seq", "tx_id", F.col("order_id").cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("pay_channel"), "epoch_s",
    )
    recs = receipts.select(
        F.lit("receipt").alias("side"), "seq", "tx_id", F.lit(None).cast("string").alias("order_id"),
        "pay_channel", "epoch_s",
    )
    both = pays.unionByName(recs).withColumn("ts", _seconds()).withWatermark("ts", delay)
    return SingleSlotReconciliation(flush).results(both)


# ---------------------------------------------------------------- wiring

def _out(root: str, name: str) -> str:
    return os.path.join(root, name)


def start_ranked_job(
    counts: DataFrame, rank, report, output: str, checkpoint: str, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Rank each batch of finished windows; write the ranking and the reports."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranked = rank(batch).persist()
        try:
            ranked.write.mode("overwrite").parquet(_out(output, f"ranking/batch_id={batch_id}"))
            report(ranked).write.mode("overwrite").parquet(_out(output, f"reports/batch_id={batch_id}"))
        finally:
            ranked.unpersist()

    return sinks.write_batches(counts, checkpoint, handle, "append", trigger)


def start_url_rankings(
    lines: DataFrame, output: str, checkpoint: str, n: int = 5, delay: int = 1, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Rank every ten-minute window, sliding by five seconds, when it ends; rank it again for late lines.

    Rankings are in ``<output>/ranking``, and lines that do not parse in ``<output>/quarantine``.
    """
    table = url_rankings(lines.sparkSession, output, n, delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = hits_stream(batch)
        bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
        bad.write.mode("overwrite").parquet(_out(output, f"quarantine/batch_id={batch_id}"))
        table.add(parsed.where(F.col("reason").isNull()).select(F.col("epoch_s").alias("time"), "url"), batch_id)

    return sinks.write_batches(lines, checkpoint, handle, trigger=trigger)


def url_rankings(spark: SparkSession, output: str, n: int = 5, delay: int = 1) -> WindowTable:
    return WindowTable(
        spark, _out(output, "ranking"), 600, 5, ["url"], delay, lambda counts: rank_urls(counts, n), ["window_end", "rank"],
        lambda panes: contenders(panes, n, "pane", 600, "url", F.col("n")),
    )


def marketing_windows(spark: SparkSession, output: str, delay: int = 1000) -> WindowTable:
    start = lambda counts: counts.select((F.col("window_end") - 3_600_000).alias("window_start"), "*")
    return WindowTable(spark, output, 3_600_000, 10_000, ["channel", "behavior"], delay, start, ["window_end", "channel", "behavior"])


def start_marketing_counts(
    raw: DataFrame, output: str, checkpoint: str, by_channel: bool = True, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Marketing actions per hour, sliding by ten seconds."""
    table = marketing_windows(raw.sparkSession, output)
    return sinks.write_batches(marketing_actions(raw, by_channel), checkpoint, table.add, trigger=trigger)


def province_windows(spark: SparkSession, output: str, delay: int = 1) -> WindowTable:
    return WindowTable(spark, _out(output, "provinces"), 3600, 5, ["province"], delay)


def start_click_cap(
    raw: DataFrame, output: str, checkpoint: str, max_count: int = 100, reset: str = "event_day",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """One pass through the cap with two outputs: warnings, and passing clicks per province and hour."""
    provinces = province_windows(raw.sparkSession, output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            click_warnings(batch, max_count).write.mode("overwrite").parquet(_out(output, f"warnings/batch_id={batch_id}"))
            passing = batch.where(~F.col("warning"))
            provinces.add(passing.select(F.col("epoch_s").alias("time"), stripped("province").alias("province")), batch_id)
        finally:
            batch.unpersist()

    return sinks.write_batches(capped_clicks_stream(raw, max_count, reset), checkpoint, handle, trigger=trigger)
