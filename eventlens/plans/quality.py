"""Cross-feed data quality: validation counts and lateness profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.operators import ingest
from eventlens.operators.scan import with_running
from eventlens.sources.tables import read_feed

SEQ_CHUNK = 1 << 20

FEEDS = (
    "user_behavior",
    "access_log",
    "ad_clicks",
    "marketing_events",
    "login_events",
    "order_events",
    "receipts",
)

# Watermark delay each streaming job allows, in milliseconds.
LATENESS_BOUND_MS = {"access_log": 1000, "login_events": 5000}


def _validity(spark: SparkSession, base: str, feed: str) -> tuple[DataFrame, Column]:
    raw = read_feed(spark, base, feed)
    if feed == "access_log":
        parsed = ingest.parse_access_log(raw)
        return parsed, F.col("reason").isNull()
    checks = {
        "user_behavior": ingest.behavior_checks,
    }
    if feed in checks:
        return raw, checks[feed]().isNull()
    ingested = {
        "ad_clicks": ingest.ingest_ad_clicks,
        "marketing_events": ingest.ingest_marketing,
        "login_events": ingest.ingest_logins,
        "order_events": ingest.ingest_orders,
        "receipts": ingest.ingest_receipts,
    }[feed](raw)
    # Same rules as the ingest job: a row is valid when it reaches its typed output.
    tagged = ingested.valid.select("seq", F.lit(True).alias("_ok")).unionByName(
        ingested.rejected.select("seq", F.lit(False).alias("_ok"))
    )
    return tagged, F.col("_ok")


def feed_quality(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """rows, records (distinct seq), valid and rejected for one feed."""
    df, ok = _validity(spark, base, feed)
    per_record = df.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(F.when(ok, 1).otherwise(0)).alias("_valid_rows"),
    )
    # The behavior ingest keeps one row per record; the others keep every row.
    valid = (
        F.sum(F.when(F.col("_valid_rows") > 0, 1).otherwise(0))
        if feed == "user_behavior"
        else F.sum("_valid_rows")
    )
    totals = per_record.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        valid.cast("bigint").alias("valid"),
    )
    return totals.select(
        F.lit(feed).alias("feed"), "rows", "records", "valid",
        (F.col("records") - F.col("valid")).alias("rejected"),
    )


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per feed: stored rows, distinct records, valid and rejected rows."""
    return reduce(DataFrame.unionByName, [feed_quality(spark, base, f) for f in FEEDS])


def event_time_ms(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """(seq, t) with t the event time in ms, one row per record, time known."""
    raw = read_feed(spark, base, feed)
    if feed == "access_log":
        parsed = ingest.parse_access_log(raw).where(F.col("reason").isNull())
        df = parsed.select("seq", (F.col("epoch_s") * 1000).alias("t"))
    elif feed == "marketing_events":
        df = raw.select("seq", F.col("epoch_ms").alias("t"))
    else:
        df = raw.select("seq", (F.col("epoch_s") * 1000).alias("t"))
    df = df.where(F.col("t").isNotNull() & F.col("seq").isNotNull())
    return df.dropDuplicates(["seq"]) if feed == "user_behavior" else df


def feed_lateness(spark: SparkSession, base: str, feed: str, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Lateness profile of one feed: how far each row trails the latest earlier time."""
    times = event_time_ms(spark, base, feed)
    scanned = with_running(
        times, [], "seq", floor_div("seq", seq_chunk), {"_m": ("max", F.col("t"))}, inclusive=False
    )
    late = F.greatest(F.coalesce(F.col("_m") - F.col("t"), F.lit(0)), F.lit(0))
    bound = LATENESS_BOUND_MS.get(feed, 0)
    profile = scanned.select(late.alias("_late")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_late") > 0, 1).otherwise(0)).cast("bigint").alias("disordered"),
        F.sum(F.when(F.col("_late") > bound, 1).otherwise(0)).cast("bigint").alias("beyond_bound"),
        F.coalesce(F.max("_late"), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )
    return profile.select(
        F.lit(feed).alias("feed"), "rows", "disordered", "beyond_bound",
        F.lit(bound).cast("bigint").alias("bound_ms"), "max_lateness_ms",
    )


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Lateness profile of every feed, to choose watermark delays."""
    return reduce(DataFrame.unionByName, [feed_lateness(spark, base, f) for f in FEEDS])
