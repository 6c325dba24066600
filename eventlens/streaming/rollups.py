"""Visitor counts per hour, day and week, kept up to date from stored bitmaps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.visitors import FIRST_MONDAY, WEEK, hourly_bitmaps, period_start, united, visitor_rollup
from eventlens.streaming import sinks
from eventlens.streaming.merged_table import MergedTable, latest_per

PERIOD = ["grain", "start_s"]


def start_visitor_rollup(
    raw: DataFrame, output: str, checkpoint: str, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Add every batch's views to the bitmaps of their hours, then count anew what they touch.

    The feed is read once.  Counts of a week, its days and hours come from the stored bitmaps
    of that week alone.  ``<output>/bitmaps`` and ``<output>/visitors`` are merged tables.
    """
    spark = raw.sparkSession
    bitmaps = MergedTable(spark, os.path.join(output, "bitmaps"), united)
    counts = MergedTable(spark, os.path.join(output, "visitors"), latest_per(PERIOD))
    week = period_start(F.col("hour_s"), WEEK, FIRST_MONDAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bitmaps.add(hourly_bitmaps(batch), batch_id)
        # Hours of a batch lie in few weeks, so this list is short.
        added = spark.read.parquet(bitmaps.run(0, batch_id)).select(week.alias("week")).distinct()
        touched = [r.week for r in added.collect()]
        counts.add(visitor_rollup(bitmaps.read().where(week.isin(touched))), batch_id)

    return sinks.write_batches(raw, checkpoint, handle, trigger=trigger)


def read_visitor_rollup(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_latest(spark, os.path.join(output, "visitors"), PERIOD)
