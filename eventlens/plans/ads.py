"""Jobs over the ad click log: fraud cap, warnings and clicks by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import stripped
from eventlens.operators import ads
from eventlens.operators.ingest import ingest_ad_clicks as _ingest
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import window_counts
from eventlens.sources.tables import read_feed

GEO_WINDOW, GEO_SLIDE = 3600, 5


def ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "ad_clicks")


def ingest_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(ad_clicks(spark, base)).valid


def capped_ad_clicks(spark: SparkSession, base: str, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    """Clicks passing the per-day cap, columns as stored."""
    return ads.cap_ad_clicks(ad_clicks(spark, base), max_count)


def ad_blacklist_warnings(spark: SparkSession, base: str, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    """One warning per (user, ad, UTC day) at the first click over the cap."""
    return ads.ad_blacklist_warnings(ad_clicks(spark, base), max_count)


def ad_cap_wall_clock(spark: SparkSession, base: str, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    """Cap whose counters reset at wall-clock UTC midnight.

    A batch run happens within one wall-clock day, so every click of a
    (user, ad) shares one counter; the streaming form resets it at midnight.
    """
    return ads.cap_ad_clicks(ad_clicks(spark, base), max_count, reset="wall_clock")


def province_counts(clicks: DataFrame, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    capped = ads.cap_ad_clicks(clicks, max_count).select(
        stripped("province").alias("province"), "epoch_s"
    )
    return window_counts(capped, "epoch_s", GEO_WINDOW, GEO_SLIDE, ["province"])


def ad_clicks_by_province(spark: SparkSession, base: str, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    """Capped clicks per province in one-hour windows sliding by five seconds."""
    return province_counts(ad_clicks(spark, base), max_count).select("window_end", "province", "cnt")


def hot_provinces(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Top ``n`` provinces by capped clicks per window, ties by province."""
    ranked = top_n(province_counts(ad_clicks(spark, base)), n, tie_cols=["province"])
    return ranked.select("window_end", F.col("rank").cast("int"), "province", "cnt")


def ad_blacklist_daily(spark: SparkSession, base: str, max_count: int = ads.MAX_CLICKS) -> DataFrame:
    """Per UTC day: pairs over the cap, distinct offending users, dropped clicks."""
    groups = ads.over_cap_groups(ad_clicks(spark, base), max_count)
    return groups.groupBy("day").agg(
        F.count(F.lit(1)).alias("warned_pairs"),
        F.count_distinct("user_id").alias("warned_users"),
        F.sum(F.col("clicks") - F.lit(max_count)).alias("dropped_clicks"),
    ).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
             "warned_pairs", "warned_users", "dropped_clicks")
