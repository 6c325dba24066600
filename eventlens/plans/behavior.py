"""Jobs over the user behavior feed: trending items, page views and visitors.

Every function takes the Spark session and the folder holding the feeds and
returns a lazy DataFrame.  A record is one distinct ``seq``: the topic
redelivers some records, and the copies are identical, so deduplicating on
``seq`` (one shuffle on a narrow projection) restores exactly-once counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import bitmap_offset, floor_div, is_exactly, stripped
from eventlens.operators import visitors
from eventlens.operators.ingest import behavior_line, ingest_behavior as _ingest
from eventlens.operators.ranking import leaderboard_text, top_n
from eventlens.operators.scan import with_running
from eventlens.operators.windows import tumbling_end, window_counts, window_sums
from eventlens.sources.tables import read_feed

HOUR = 3600
ITEM_WINDOW, ITEM_SLIDE, TOP_ITEMS = 3600, 300, 3
BITMAP_BITS = 1 << 29
# Width of the seq chunks used by ordered scans (bounded work per task).
SEQ_CHUNK = 1 << 20


def behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "user_behavior")


def page_views(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Page views: stripped behavior equals 'pv' (case-sensitive), time known."""
    views = raw.where(is_exactly("behavior", "pv") & F.col("epoch_s").isNotNull())
    views = views.select("seq", "user_id", "item_id", "category_id", "epoch_s")
    return one_per_record(views) if dedup else views


def one_per_record(rows: DataFrame) -> DataFrame:
    """One row for each ``seq``, found by sorting instead of hashing.

    Hardly any record comes twice, so a hash table of them would be as long as
    the task's input, before the shuffle and after it.  A sort holds half as much,
    once.  The fixed partition count keeps adaptive execution from merging tasks by
    their compressed size, which is far less than what they hold.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy = F.row_number().over(Window.partitionBy("seq").orderBy("seq"))
    return rows.repartition(parts, "seq").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def visitor_views(raw: DataFrame) -> DataFrame:
    """Page views with a known user, for visitor counts (copies change nothing)."""
    return raw.where(
        is_exactly("behavior", "pv") & F.col("epoch_s").isNotNull() & F.col("user_id").isNotNull()
    ).select("seq", "user_id", "epoch_s")


# ---------------------------------------------------------------- items

def item_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Views per item in one-hour windows sliding by five minutes."""
    views = page_views(behavior(spark, base))
    return window_counts(views, "epoch_s", ITEM_WINDOW, ITEM_SLIDE, ["item_id"]).select(
        "window_end", "item_id", "cnt"
    )


def hot_items(spark: SparkSession, base: str, n: int = TOP_ITEMS) -> DataFrame:
    """Top ``n`` items per sliding window, ties by smaller item id."""
    ranked = top_n(item_view_counts(spark, base), n, tie_cols=["item_id"])
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "cnt")


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One text leaderboard per hot-items window (item id and view labels)."""
    line = F.concat(
        F.lit("No"), F.col("rank").cast("string"),
        F.lit(":商品ID="), F.col("item_id").cast("string"),
        F.lit("浏览量="), F.col("cnt").cast("string"), F.lit("\n"),
    )
    return leaderboard_text(hot_items(spark, base), line, 43)


def mean_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Truncated mean page-view time per item and sliding window."""
    views = page_views(behavior(spark, base))
    sums = window_sums(
        views, "epoch_s", ITEM_WINDOW, ITEM_SLIDE, ["item_id"], {"_sum": F.col("epoch_s")}
    )
    return sums.select(
        "window_end", "item_id", F.expr("_sum div cnt").cast("double").alias("mean_s")
    )


def hot_categories(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Top ``n`` categories by page views per sliding window."""
    views = page_views(behavior(spark, base)).where(F.col("category_id").isNotNull())
    counts = window_counts(views, "epoch_s", ITEM_WINDOW, ITEM_SLIDE, ["category_id"])
    ranked = top_n(counts, n, tie_cols=["category_id"])
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "cnt")


def behavior_counts_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Records per stripped behavior in one-hour windows sliding by five seconds."""
    raw = behavior(spark, base)
    records = (
        raw.where(F.col("epoch_s").isNotNull() & F.col("behavior").isNotNull())
        .select("seq", stripped("behavior").alias("behavior"), "epoch_s")
        .dropDuplicates(["seq"])
    )
    return window_counts(records, "epoch_s", HOUR, 5, ["behavior"]).select(
        "window_end", "behavior", "cnt"
    )


# ---------------------------------------------------------------- traffic

def page_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Page views per tumbling UTC hour."""
    views = page_views(behavior(spark, base))
    return views.groupBy(tumbling_end("epoch_s", HOUR).alias("window_end")).agg(
        F.count(F.lit(1)).alias("pv")
    )


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users with a page view per tumbling UTC hour."""
    views = visitor_views(behavior(spark, base))
    return views.groupBy(tumbling_end("epoch_s", HOUR).alias("window_end")).agg(
        F.count_distinct("user_id").alias("uv")
    )


def bitmap_counts(views: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Distinct one-hash bitmap offsets per hour: the bits that would be set.

    Counting distinct offsets gives the bitmap's count without building it, and
    ships eight bytes for each visitor instead of a bitmap chunk.
    """
    return (
        views.select(tumbling_end("epoch_s", HOUR).alias("window_end"), bitmap_offset("user_id", bits).alias("_off"))
        .groupBy("window_end")
        .agg(F.count_distinct("_off").alias("uv"))
    )


def bitmap_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate hourly visitors: distinct offsets of a 2^29-bit one-hash bitmap."""
    return bitmap_counts(visitor_views(behavior(spark, base)))


def visitor_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Bitmap visitors per hour, day and week; days and weeks unite the hours' bitmaps."""
    return visitors.visitor_rollup(visitors.hourly_bitmaps(behavior(spark, base)))


def traffic_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views, exact and bitmap visitors per hour, and the bitmap's undercount."""
    raw = behavior(spark, base)
    views = page_views(raw)
    hourly = views.groupBy(tumbling_end("epoch_s", HOUR).alias("window_end")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )
    bitmap = bitmap_counts(visitor_views(raw)).withColumnRenamed("uv", "uv_bitmap")
    joined = hourly.join(bitmap, "window_end", "left")
    uv_bitmap = F.coalesce(F.col("uv_bitmap"), F.lit(0)).cast("bigint")
    return joined.select(
        "window_end", "pv", "uv", uv_bitmap.alias("uv_bitmap"),
        (F.col("uv") - uv_bitmap).alias("undercount"),
    )


def approx_unique_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of hourly visitors (about 16 KB of registers per hour).

    With ``rsd=0.01`` a 10% error is ten standard deviations away, and small
    counts fall in the sketch's linear-counting range, where it is exact in
    practice.
    """
    views = visitor_views(behavior(spark, base))
    return views.groupBy(tumbling_end("epoch_s", HOUR).alias("window_end")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")
    )


def running_unique_visitors(
    spark: SparkSession, base: str, bits: int = BITMAP_BITS, seq_chunk: int = SEQ_CHUNK
) -> DataFrame:
    """After every page view, the distinct bitmap offsets of its hour so far.

    Each (hour, offset) counts from its first seq on, so the value at a view is
    a running count of first appearances along seq within the hour, computed as
    a chunked running sum (no hour is sorted in one task).
    """
    views = (
        visitor_views(behavior(spark, base))
        .dropDuplicates(["seq"])
        .select(
            "seq",
            tumbling_end("epoch_s", HOUR).alias("window_end"),
            bitmap_offset("user_id", bits).alias("_off"),
        )
    )
    firsts = views.groupBy("window_end", "_off").agg(F.min("seq").alias("seq"))
    events = views.select("window_end", "seq", F.lit(0).alias("_inc")).unionByName(
        firsts.select("window_end", "seq", F.lit(1).alias("_inc"))
    )
    events = events.withColumn("_view", F.col("_inc") == 0)
    running = with_running(
        events, ["window_end"], "seq", floor_div("seq", seq_chunk),
        {"uv": ("sum", F.col("_inc"))},
    )
    return running.where("_view").select("window_end", "seq", F.col("uv").cast("bigint"))


# ---------------------------------------------------------------- landing

def ingest_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated behavior records (valid ones)."""
    return _ingest(behavior(spark, base)).valid


def behavior_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Behavior records failing validation, with the first failed check."""
    return _ingest(behavior(spark, base)).rejected.select("seq", "reason")


def behavior_messages(spark: SparkSession, base: str) -> DataFrame:
    """One comma-separated text message per record, as published to the topic."""
    records = behavior(spark, base).dropDuplicates(["seq"])
    return records.select("seq", behavior_line(records).alias("value"))


def behavior_records(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one row per record, all columns as stored."""
    return behavior(spark, base).dropDuplicates(["seq"])
