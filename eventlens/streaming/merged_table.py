"""Tables that a stream keeps up to date while others read them.

Every micro-batch adds a run of rows, and rows of several runs can be merged: the latest
row of a key replaces the others, counts add up, bitmaps unite.  Whenever ``fan`` runs of a
level are complete they are merged to one run of the next level.  A reader opens the
largest runs that cover all batches, fewer than ``fan`` per level, so reading costs about the
same after ten batches and after a million, and a row is rewritten once per level.

A run is named by its place, not by when it was written.  A batch that is repeated after
a failure replaces its own run and the merges that it completes, and changes nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 8
BATCH = "batch_id"


def latest_per(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge that keeps, per key, the row of the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*[F.col(c) for c in rows.columns if c not in keys]), F.col(BATCH))
        return rows.groupBy(*keys).agg(row.alias("row")).select(*keys, "row.*")

    return merge


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], fan: int = FAN):
        self.spark, self.path, self.merge, self.fan = spark, path, merge, fan

    def run(self, level: int, place: int) -> str:
        return os.path.join(self.path, f"level-{level}", f"run-{place}")

    def _complete(self, level: int, place: int) -> bool:
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.run(level, place), "_SUCCESS"))
        return mark.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(mark)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; batches are numbered from 0 without gaps."""
        marked = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        self.merge(marked).write.mode("overwrite").parquet(self.run(0, batch_id))
        level, place = 1, batch_id + 1
        while place % self.fan == 0:
            place //= self.fan
            parts = [self.run(level - 1, i) for i in range((place - 1) * self.fan, place * self.fan)]
            self.merge(self.spark.read.parquet(*parts)).write.mode("overwrite").parquet(self.run(level, place - 1))
            level += 1

    def runs(self) -> list[str]:
        """The runs that together hold all complete batches."""
        top = 0
        while self._complete(top + 1, 0):
            top += 1
        found, done = [], 0
        for level in range(top, -1, -1):
            width = self.fan**level
            while done % width == 0 and self._complete(level, done // width):
                found.append(self.run(level, done // width))
                done += width
        return found

    def read(self) -> DataFrame | None:
        """All rows, merged; None before the first batch."""
        runs = self.runs()
        return self.merge(self.spark.read.parquet(*runs)) if runs else None
