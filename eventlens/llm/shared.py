"""Helpers of the corpus operators: table access, scratch tables, repeated spans."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 1_000
_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_AT_ONCE),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    The folder is shared by all executors, so what is written there outlives any
    of them.  The JVM removes it when the session's process ends.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = os.path.join(root, "corpus", f"{label}-{uuid.uuid4().hex[:12]}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


@contextmanager
def careful_writes(spark: SparkSession) -> Iterator[None]:
    """Settings for the time in which a scratch table is written.

    Python workers get at most ``TEXTS_AT_ONCE`` rows at a time: texts can be long, and a batch
    is held several times over, in the JVM, in Arrow and in Python.  Shuffle files go as soon as
    the table is complete.
    """
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a scratch table and read back: computed once, in small batches, lineage cut."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with careful_writes(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def as_struct(columns: list[str]) -> Column:
    """The columns as one struct, in which no name can clash with that of a working column."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in columns])


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once per row, however often they are named later.

    Spark copies the expression of a plain column to wherever the column is used, into
    the body of a lambda, too.  The output of a generator is left as it is.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def bounded_sample(rows: DataFrame, group: str, key: Column, size: int, counts: dict[str, int] | None = None) -> DataFrame:
    """Up to ``size`` rows of each value of ``group``, the first by a hash of ``key``, with ``place`` from 1.

    A threshold taken from the counts passes about twice as many rows of a group as are wanted,
    so ranking them takes no more memory where the group is large.  ``group`` has few values.
    """
    if counts is None:
        counts = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    if not counts:
        return rows.withColumn("place", F.lit(1)).limit(0)
    share = F.create_map(*[F.lit(v) for value, n in counts.items() for v in (value, 2.0 * size / n)])[F.col(group)]
    order = F.xxhash64(key)
    place = F.row_number().over(Window.partitionBy(group).orderBy(order, key))
    passed = rows.where(F.pmod(order, F.lit(1 << 30)) / float(1 << 30) < share)
    return passed.withColumn("place", place).where(F.col("place") <= size)


def later_repeats(spans: DataFrame, label: str) -> DataFrame:
    """Spans whose ``key`` occurs earlier in the corpus.

    ``spans`` has ``key`` (a content hash), ``doc`` and ``first`` and ``last``
    positions.  The earliest span of a key, by (doc, first), is dropped and all
    others are returned.  Keys are counted with map-side aggregation, and the
    table of repeated keys has one row per key, so a passage that fills a large
    part of the corpus is a skewed join side that adaptive execution splits.
    """
    repeated = stored(
        spans.groupBy("key")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("origin"))
        .where("n > 1")
        .select("key", "origin"),
        label,
    )
    return spans.join(repeated, "key").where(F.struct("doc", "first") != F.col("origin"))
