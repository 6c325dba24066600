"""Raw feed tables.

Each feed is stored as Parquet with a fixed schema; the schema is spelled out
here so streaming reads never infer it and batch reads can be checked against
it.  Readers take the folder that holds the feeds as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEED_SCHEMAS: dict[str, StructType] = {
    "user_behavior": _schema(
        ("seq", LongType()),
        ("user_id", LongType()),
        ("item_id", LongType()),
        ("category_id", IntegerType()),
        ("behavior", StringType()),
        ("epoch_s", LongType()),
    ),
    "access_log": _schema(("seq", LongType()), ("line", StringType())),
    "ad_clicks": _schema(
        ("seq", LongType()),
        ("user_id", LongType()),
        ("ad_id", LongType()),
        ("province", StringType()),
        ("city", StringType()),
        ("epoch_s", LongType()),
    ),
    "marketing_events": _schema(
        ("seq", LongType()),
        ("user_id", StringType()),
        ("behavior", StringType()),
        ("channel", StringType()),
        ("epoch_ms", LongType()),
    ),
    "login_events": _schema(
        ("seq", LongType()),
        ("user_id", LongType()),
        ("ip", StringType()),
        ("event_type", StringType()),
        ("epoch_s", LongType()),
    ),
    "order_events": _schema(
        ("seq", LongType()),
        ("order_id", LongType()),
        ("event_type", StringType()),
        ("tx_id", StringType()),
        ("epoch_s", LongType()),
    ),
    "receipts": _schema(
        ("seq", LongType()),
        ("tx_id", StringType()),
        ("pay_channel", StringType()),
        ("epoch_s", LongType()),
    ),
}


def feed_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(base, name))


def read_feed_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of Parquet files of one feed (fixed schema)."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line, in column ``value`` (batch or stream)."""
    if streaming:
        return spark.readStream.text(path)
    return spark.read.text(path)
