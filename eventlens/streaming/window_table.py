"""Sliding window counts of a stream, without a copy of each row per window.

Every batch is summed into panes, the largest intervals that all window borders respect,
and the sums go to a merged table.  Windows are counted from the panes once event time has
passed their end by ``delay``.  A later row changes its pane, and the finished windows around
it are counted and published again, however late it is.  Any window size and slide will do.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.operators.windows import window_sums
from eventlens.streaming.merged_table import MergedTable, latest_per


class WindowTable:
    """Counts per (window_end, *keys) of rows with an integer ``time``; ``size``, ``slide`` and
    ``delay`` are in its unit.

    ``report`` turns the counts of finished windows into the rows to publish, which are unique by
    ``report_keys``; without it the counts are published.  ``needed`` may leave out panes (``pane``,
    keys and count ``n``) that do not change the report.  ``<path>/panes`` and ``<path>/windows`` are
    merged tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, size: int, slide: int, keys: list[str], delay: int,
        report: Callable[[DataFrame], DataFrame] | None = None, report_keys: list[str] | None = None,
        needed: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.path, self.size, self.slide, self.keys, self.delay = spark, path, size, slide, keys, delay
        self.report, self.needed = report or (lambda counts: counts), needed or (lambda panes: panes)
        self.panes = MergedTable(spark, os.path.join(path, "panes"), self._summed)
        self.windows = MergedTable(spark, os.path.join(path, "windows"), latest_per(report_keys or ["window_end", *keys]))

    def _summed(self, panes: DataFrame) -> DataFrame:
        return panes.groupBy("pane", *self.keys).agg(F.sum("n").alias("n"))

    def _finished(self, batch_id: int, latest: int | None) -> tuple[int | None, int | None]:
        """The last finished window end before and after this batch; both are null until there is a row."""
        progress = lambda i: os.path.join(self.path, "progress", f"batch-{i}")
        before = self.spark.read.parquet(progress(batch_id - 1)).first()[0] if batch_id else None
        after = max((t for t in (before, None if latest is None else latest - self.delay) if t is not None), default=None)
        self.spark.createDataFrame([(after,)], "finished long").coalesce(1).write.mode("overwrite").parquet(progress(batch_id))
        return before, after

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Count the rows (``time`` and keys) of a batch and publish the windows that they finish or change."""
        length, time = gcd(self.size, self.slide), F.col("time")
        pane = (time - F.pmod(time, F.lit(length))).alias("pane")
        self.panes.add(rows.where(time.isNotNull()).groupBy(pane, *self.keys).agg(F.count("*").alias("n")), batch_id)
        added = self.spark.read.parquet(self.panes.run(0, batch_id))
        before, after = self._finished(batch_id, added.agg(F.max("pane")).first()[0])
        # Windows are taken by sections of their ends, each as long as a window.
        section = lambda column: floor_div(column, self.size).alias("section")
        around = lambda column: F.explode(F.array(section(column), section(column) + 1)).alias("section")
        changed = added.select(around("pane"))
        if before is not None:
            changed = changed.union(self.spark.range(before // self.size, after // self.size + 1).toDF("section"))
        changed = changed.distinct()
        # A window reaches back into the section before that of its end.
        touched = changed.select(F.explode(F.array("section", F.col("section") - 1)).alias("section")).distinct()
        panes = self.panes.read().select("*", section("pane")).join(touched, "section", "left_semi").drop("section")
        counts = window_sums(self.needed(panes), "pane", self.size, self.slide, self.keys, {"cnt": F.col("n")}, count_col="panes").drop("panes")
        finished = counts.where(F.col("window_end") <= F.lit(after).cast("long")).select("*", section("window_end"))
        self.windows.add(self.report(finished.join(changed, "section", "left_semi").drop("section")), batch_id)

    def read(self) -> DataFrame:
        """What is published so far."""
        return self.windows.read().drop("batch_id")
