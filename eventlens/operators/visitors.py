"""Visitor bitmaps that are stored once and combined afterwards.

A bitmap of 2^29 bits is kept as rows of 64 bits: the hour, the number of the word within
the bitmap, and its bits.  Words without a visitor have no row, so a quiet hour is small,
and a full one has at most 2^23 rows.  Bitmaps unite by a bitwise or per word: hours make
days and weeks, and late views join the hour they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import SECONDS_PER_DAY, bitmap_offset, is_exactly

BITMAP_BITS = 1 << 29
HOUR, WEEK = 3600, 7 * SECONDS_PER_DAY
FIRST_MONDAY = 4 * SECONDS_PER_DAY  # 1970-01-05


def period_start(time: Column, length: int, first: int = 0) -> Column:
    return time - F.pmod(time - first, F.lit(length))


def united(bitmaps: DataFrame) -> DataFrame:
    """Bitmaps (hour_s, word, bits) with one row per hour and word."""
    return bitmaps.groupBy("hour_s", "word").agg(F.bit_or("bits").alias("bits"))


def hourly_bitmaps(behavior: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """The visitors of every hour with a page view; repeated rows change nothing."""
    views = behavior.where(is_exactly("behavior", "pv") & F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull())
    offsets = views.select(period_start(F.col("epoch_s"), HOUR).alias("hour_s"), bitmap_offset("user_id", bits).alias("offset"))
    bit = F.expr("shiftleft(1L, cast(offset & 63 as int))")
    return united(offsets.select("hour_s", F.shiftright("offset", 6).alias("word"), bit.alias("bits")))


def visitor_rollup(bitmaps: DataFrame) -> DataFrame:
    """Distinct visitors per hour, day and week (from Monday), as (grain, start_s, uv)."""
    hour = F.col("hour_s")
    periods = F.array(
        F.struct(F.lit("hour").alias("grain"), hour.alias("start_s")),
        F.struct(F.lit("day").alias("grain"), period_start(hour, SECONDS_PER_DAY).alias("start_s")),
        F.struct(F.lit("week").alias("grain"), period_start(hour, WEEK, FIRST_MONDAY).alias("start_s")),
    )
    return (
        bitmaps.select("word", "bits", F.inline(periods))
        .groupBy("grain", "start_s", "word").agg(F.bit_or("bits").alias("bits"))
        .groupBy("grain", "start_s").agg(F.sum(F.bit_count("bits")).alias("uv"))
    )
