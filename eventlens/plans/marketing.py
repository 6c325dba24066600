"""Jobs over the app marketing feed: sliding counts by channel and in total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of_millis, floor_div
from eventlens.operators.ingest import ingest_marketing as _ingest
from eventlens.operators.windows import window_counts
from eventlens.operators.scan import with_running
from eventlens.sources.tables import read_feed

WINDOW_MS, SLIDE_MS = 3_600_000, 10_000
EXCLUDED = "UNINSTALL"


def marketing(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "marketing_events")


def ingest_marketing(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(marketing(spark, base)).valid


def _kept(raw: DataFrame, need_channel: bool) -> DataFrame:
    cond = F.col("behavior").isNotNull() & (F.col("behavior") != F.lit(EXCLUDED))
    if need_channel:
        cond = cond & F.col("channel").isNotNull()
    return raw.where(cond)


def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Actions other than uninstalls per (channel, behavior), 1 h windows by 10 s."""
    kept = _kept(marketing(spark, base), True).select("channel", "behavior", "epoch_ms")
    counts = window_counts(kept, "epoch_ms", WINDOW_MS, SLIDE_MS, ["channel", "behavior"])
    return counts.select(
        (F.col("window_end") - F.lit(WINDOW_MS)).alias("window_start"),
        "window_end", "channel", "behavior", "cnt",
    )


def marketing_total(spark: SparkSession, base: str) -> DataFrame:
    """All actions other than uninstalls, 1 h windows by 10 s, one overall channel."""
    kept = _kept(marketing(spark, base), False).select("epoch_ms")
    counts = window_counts(kept, "epoch_ms", WINDOW_MS, SLIDE_MS)
    return counts.select(
        (F.col("window_end") - F.lit(WINDOW_MS)).alias("window_start"),
        "window_end",
        F.lit("app marketing").alias("channel"),
        F.lit("total").alias("behavior"),
        "cnt",
    )


def marketing_channel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Actions other than uninstalls per UTC day, channel and behavior."""
    kept = _kept(marketing(spark, base), True)
    return kept.groupBy(
        day_of_millis("epoch_ms").alias("day"), "channel", "behavior"
    ).agg(F.count(F.lit(1)).alias("cnt"))


def install_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every install with the user's last click before it, however long ago; null where there is none."""
    is_kind = lambda kind: F.col("behavior") == kind
    rows = read_feed(spark, base, "marketing_events").where(is_kind("CLICK") | is_kind("INSTALL"))
    rows = rows.withColumn("at", F.struct("epoch_ms", "seq"))
    click = F.when(is_kind("CLICK"), F.struct("epoch_ms", "seq", "channel"))
    credited = with_running(
        rows, ["user_id"], "at", floor_div("epoch_ms", 86_400_000), {"click": ("max", click)}, inclusive=False
    )
    return credited.where(is_kind("INSTALL")).select(
        "seq", "user_id", F.col("epoch_ms").alias("install_ms"), F.col("click.seq").alias("click_seq"),
        F.col("click.epoch_ms").alias("click_ms"), F.col("click.channel").alias("channel"),
    )
