"""Typed records from the shop's comma-separated text logs.

A line holds the fields of its feed in the order of the feed's schema, without ``seq``.
Every field loses the blanks and control characters around it (all up to U+0020), and
fields beyond the last are ignored.  The schema alone says which fields a feed has and
which of them are numbers, so one parser serves all feeds, in batches and on streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from eventlens.operators.ingest import ON_ERROR, first_failure
from eventlens.sources.tables import FEED_SCHEMAS

TEXT_FEEDS = ("user_behavior", "ad_clicks", "login_events", "order_events", "receipts")
EDGES = "".join(map(chr, range(0x21)))


def line_fields(feed: str) -> list[StructField]:
    return [f for f in FEED_SCHEMAS[feed].fields if f.name != "seq"]


def parse_lines(lines: DataFrame, feed: str, line_col: str = "value", on_error: str = "quarantine") -> DataFrame:
    """``lines`` with the feed's fields, the time ``ts`` and ``reason``.

    ``reason`` is null for valid lines.  A line is invalid if it is null, has too few fields, or
    has anything but a whole decimal number that fits the type in the place of a number; then all
    fields are null.  Text fields keep their case and can be empty.  ``on_error="fail"`` stops at
    the first invalid line instead.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    fields = line_fields(feed)
    parts = F.transform(F.split(line_col, ",", -1), lambda part: F.trim(part, F.lit(EDGES)))

    def value(i: int, field: StructField) -> Column:
        part = F.get("_parts", F.lit(i))
        if isinstance(field.dataType, StringType):
            return part
        return F.when(part.rlike("^[+-]?[0-9]+$"), part.try_cast(field.dataType))

    values = [value(i, field).alias(field.name) for i, field in enumerate(fields)]
    reason = first_failure(
        [(F.coalesce(F.size("_parts"), F.lit(0)) < len(fields), "too few fields")]
        + [(F.col("_read")[f.name].isNull(), f"{f.name} is no {f.dataType.simpleString()}") for f in fields]
    )
    if on_error == "fail":
        text = F.concat(F.lit(f"invalid {feed} line: "), reason, F.lit(": "), F.coalesce(line_col, F.lit("")))
        reason = F.when(reason.isNotNull(), F.raise_error(text).cast("string"))
    good = F.col("reason").isNull()
    return (
        lines.withColumn("_parts", parts).withColumn("_read", F.struct(*values)).withColumn("reason", reason)
        .select(
            *lines.columns, "reason", *[F.when(good, F.col("_read")[f.name]).alias(f.name) for f in fields],
            F.when(good, F.timestamp_seconds(F.col("_read")["epoch_s"])).alias("ts"),
        )
    )


def landed_lines(lines: dict[str, DataFrame]) -> DataFrame:
    """All lines (seq, value) of several feeds in one table: feed, seq, valid, the fields of any feed, and ts.

    Fields that a feed lacks are null.
    """
    names = {f.name: f.dataType for feed in TEXT_FEEDS for f in line_fields(feed) if f.name != "epoch_s"}

    def landed(feed: str) -> DataFrame:
        own = {f.name for f in line_fields(feed)}
        return parse_lines(lines[feed], feed).select(
            F.lit(feed).alias("feed"), "seq", F.col("reason").isNull().alias("valid"),
            *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in names.items()], "ts",
        )

    return reduce(DataFrame.unionByName, map(landed, lines))
