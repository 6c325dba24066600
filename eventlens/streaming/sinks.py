"""Streaming sources and sinks: Parquet tables, keyed upserts, routing, Kafka.

Writes that happen inside ``foreachBatch`` go to ``<path>/batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own output instead
of appending twice.  Tables with one row per key are merged tables
(:mod:`eventlens.streaming.merged_table`), which readers can open at any time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.streaming.merged_table import BATCH, MergedTable, latest_per

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """State store for the keyed state machines (needed by transformWithState)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != STATE_STORE:
        spark.conf.set(key, STATE_STORE)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_append(
    df: DataFrame, path: str, checkpoint: str, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet table."""
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start(path)


def _batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batches(
    df: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    return _trigger(writer, trigger).start()


def upsert_latest(
    df: DataFrame, path: str, keys: list[str], checkpoint: str, output_mode: str = "update",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Keep the latest value per key where others can read it while the job runs."""
    table = MergedTable(df.sparkSession, path, latest_per(keys))
    return write_batches(df, checkpoint, table.add, output_mode, trigger)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of an upserted table: per key, the row of the latest batch."""
    rows = MergedTable(spark, path, latest_per(keys)).read()
    if rows is None:
        raise FileNotFoundError(f"no complete batch in {path}")
    return rows.drop(BATCH)


def route_outputs(
    df: DataFrame,
    tag_col: str,
    paths_by_tag: dict[str, str],
    checkpoint: str,
    output_mode: str = "append",
    trigger: str | None = "availableNow",
    all_rows_path: str | None = None,
    keys: list[str] | None = None,
) -> StreamingQuery:
    """Send each tag's rows of every micro-batch to its own table; with
    ``all_rows_path`` also keep the latest row of each of ``keys`` there, for
    :func:`read_latest`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for tag, path in paths_by_tag.items():
                batch.where(F.col(tag_col) == F.lit(tag)).write.mode("overwrite").parquet(
                    _batch_path(path, batch_id)
                )
            if all_rows_path:
                MergedTable(batch.sparkSession, all_rows_path, latest_per(keys)).add(batch, batch_id)
        finally:
            batch.unpersist()

    return write_batches(df, checkpoint, handle, output_mode, trigger)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """All rows written to one routed output."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def write_console(df: DataFrame, label: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print a result stream, optionally labelled."""
    if label is not None:
        df = df.select(F.lit(label).alias("label"), "*")
    writer = df.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def read_kafka_lines(
    spark: SparkSession, servers: str, topic: str, offsets: str = "earliest"
) -> DataFrame:
    """Consume a topic as text lines: ``value`` string plus ``seq`` (the offset)
    and ``partition``; offsets order rows only within a partition."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets)
        .load()
    )
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("offset").alias("seq"),
        "partition",
        F.col("timestamp").alias("arrival_ts"),
    )


def write_kafka_lines(
    df: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
    value_col: str = "value", trigger: str | None = "availableNow",
):
    """Publish one keyless message per row (batch or stream).

    On streams the checkpoint records which input was published, so a rerun
    after a stop continues without losing records.
    """
    out = df.select(F.col(value_col).cast("string").alias("value"))
    if not df.isStreaming:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
        return None
    writer = (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()
