"""Landing of the raw feeds: typed tables for valid rows, one quarantine for the rest."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import ingest
from eventlens.operators.text_feeds import TEXT_FEEDS, parse_lines
from eventlens.sources.tables import read_feed, read_lines
from eventlens.streaming.sinks import write_batches

FEEDS = {
    "user_behavior": ingest.ingest_behavior,
    "access_log": ingest.ingest_access_log,
    "ad_clicks": ingest.ingest_ad_clicks,
    "marketing_events": ingest.ingest_marketing,
    "login_events": ingest.ingest_logins,
    "order_events": ingest.ingest_orders,
    "receipts": ingest.ingest_receipts,
}


def _rejects(feed: str, rejected: DataFrame) -> DataFrame:
    """One row per rejected record, however often it was delivered."""
    reasons = rejected.groupBy("seq").agg(F.min("reason").alias("reason"))
    return reasons.select(F.lit(feed).alias("feed"), "seq", "reason")


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every feed that fails validation, with the first failed check."""
    parts = [_rejects(feed, land(read_feed(spark, base, feed)).rejected) for feed, land in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def land_feeds(
    spark: SparkSession, base: str, output: str, feeds: Iterable[str] = FEEDS, on_error: str = "quarantine"
) -> None:
    """Write each feed's valid rows to ``<output>/<feed>`` and its rejected records to
    ``<output>/quarantine/feed=<feed>``.

    Both are replaced as a whole, so running again on the same input changes nothing.
    ``on_error="fail"`` stops at the first bad record of a feed.
    """
    for feed in feeds:
        landed = FEEDS[feed](read_feed(spark, base, feed), on_error=on_error)
        landed.valid.write.mode("overwrite").parquet(os.path.join(output, feed))
        rejects = _rejects(feed, landed.rejected).drop("feed")
        rejects.write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"feed={feed}"))


def write_parsed_lines(parsed: DataFrame, feed: str, output: str, part: str = "") -> None:
    """Valid rows of :func:`parse_lines` to ``<output>/<feed>``, invalid lines with their reason to
    ``<output>/quarantine/feed=<feed>``; ``part`` names a folder below both that is replaced."""
    valid = parsed.where("reason is null").drop("value", "reason", "epoch_s")
    valid.write.mode("overwrite").parquet(os.path.join(output, feed, part))
    invalid = parsed.where("reason is not null").select("value", "reason")
    invalid.write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"feed={feed}", part))


def land_text_feeds(
    spark: SparkSession, logs: str, output: str, feeds: Iterable[str] = TEXT_FEEDS, on_error: str = "quarantine"
) -> None:
    """Land the text files in ``<logs>/<feed>/``, replacing the tables as a whole."""
    for feed in feeds:
        write_parsed_lines(parse_lines(read_lines(spark, os.path.join(logs, feed)), feed, on_error=on_error), feed, output)


def start_landing(
    lines: DataFrame, feed: str, output: str, checkpoint: str, on_error: str = "quarantine",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Land a stream of text lines; every batch writes its own part of both tables, once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_parsed_lines(parse_lines(batch, feed, on_error=on_error), feed, output, f"batch_id={batch_id}")

    return write_batches(lines, checkpoint, handle, trigger=trigger)
