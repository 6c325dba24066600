"""Jobs over the web server access log: parsing, quarantine and trending URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ingest import ingest_access_log as _ingest, parse_access_log
from eventlens.operators.ranking import contenders, leaderboard_text, top_n
from eventlens.operators.windows import window_counts
from eventlens.sources.tables import read_feed

URL_WINDOW, URL_SLIDE, TOP_URLS = 600, 5, 5


def access_log(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "access_log")


def hits(raw: DataFrame) -> DataFrame:
    """Valid log lines as (seq, url, epoch_s)."""
    parsed = parse_access_log(raw).where(F.col("reason").isNull())
    return parsed.select("seq", F.get(F.col("_tok"), 6).alias("url"), "epoch_s")


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed access events from valid log lines."""
    return _ingest(access_log(spark, base)).valid


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be parsed, with the reason."""
    return _ingest(access_log(spark, base)).rejected


def url_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hits per URL in ten-minute windows sliding by five seconds."""
    return window_counts(hits(access_log(spark, base)), "epoch_s", URL_WINDOW, URL_SLIDE, ["url"]).select(
        "window_end", "url", "cnt"
    )


def hot_urls(spark: SparkSession, base: str, n: int = TOP_URLS) -> DataFrame:
    """Top ``n`` URLs per sliding window, ties by URL in byte order."""
    frequent = contenders(hits(access_log(spark, base)), n, "epoch_s", URL_WINDOW, "url")
    ranked = top_n(window_counts(frequent, "epoch_s", URL_WINDOW, URL_SLIDE, ["url"]), n, tie_cols=["url"])
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "cnt")


def hot_urls_report(spark: SparkSession, base: str) -> DataFrame:
    """One text leaderboard per hot-URL window (visits label)."""
    line = F.concat(
        F.lit("NO"), F.col("rank").cast("string"), F.lit(":URL= "), F.col("url"),
        F.lit("\t访问量= "), F.col("cnt").cast("string"), F.lit("\n"),
    )
    return leaderboard_text(hot_urls(spark, base), line, 44)
