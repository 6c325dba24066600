"""What shoppers do over time: visits, the way to a purchase, and coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, is_exactly
from eventlens.operators.scan import with_previous
from eventlens.plans.behavior import behavior

IDLE = 1800


def user_sessions(spark: SparkSession, base: str, idle: int = IDLE) -> DataFrame:
    """Visits per user: records less than ``idle`` seconds apart, with views and purchases.

    Session windows merge in partial aggregates, so a busy user's records are
    summed up before they meet.  Spark also merges windows that only touch, hence
    the gap of one second less.
    """
    return sessions_of(session_records(behavior(spark, base)).distinct(), idle)


def session_records(raw: DataFrame) -> DataFrame:
    """What a visit needs to know of each record."""
    return raw.where("user_id is not null and epoch_s is not null").select(
        "seq", "user_id", "epoch_s", is_exactly("behavior", "pv").alias("view"), is_exactly("behavior", "buy").alias("buy"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )


def sessions_of(records: DataFrame, idle: int = IDLE) -> DataFrame:
    """Visits from :func:`session_records`, of a table or of a stream with a watermark on ``ts``."""
    return (
        records.groupBy("user_id", F.session_window("ts", f"{idle - 1} seconds"))
        .agg(
            F.min("epoch_s").alias("start_s"),
            F.max("epoch_s").alias("end_s"),
            F.count("*").alias("actions"),
            F.count_if("view").alias("views"),
            F.count_if("buy").alias("buys"),
        )
        .drop("session_window")
    )


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category: users who viewed, and those who later put in the cart or bought."""
    at = lambda kind, pick: pick(F.when(is_exactly("behavior", kind), F.col("epoch_s")))
    users = (
        behavior(spark, base)
        .where("user_id is not null and category_id is not null and epoch_s is not null")
        .groupBy("category_id", "user_id")
        .agg(at("pv", F.min).alias("viewed"), at("cart", F.max).alias("carted"), at("buy", F.max).alias("bought"))
        .where("viewed is not null")
    )
    return (
        users.groupBy("category_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"),
            F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"),
        )
        .withColumn("buy_rate", F.col("buyers") / F.col("viewers"))
    )


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each day from then on."""
    day = F.date_from_unix_date(floor_div("epoch_s", 86_400).cast("int"))
    active = (
        behavior(spark, base)
        .where("user_id is not null and epoch_s is not null")
        .select("user_id", day.alias("day"))
        .groupBy("user_id")
        .agg(F.collect_set("day").alias("days"))
    )
    pairs = active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = pairs.groupBy("first_day", "day").agg(F.count("*").alias("users"))
    firsts = counts.where("day = first_day").select("first_day", F.col("users").alias("all_users"))
    return counts.join(firsts, "first_day").select(
        "first_day", "day", "users", (F.col("users") / F.col("all_users")).alias("share")
    )


def next_items(spark: SparkSession, base: str, idle: int = IDLE, length: int = 3) -> DataFrame:
    """Per item, the ``length`` items that most users view directly after it, within ``idle`` seconds.

    A user's views are scanned in daily chunks, so a busy account is spread over tasks.
    """
    views = (
        behavior(spark, base)
        .where(is_exactly("behavior", "pv") & F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull())
        .select("seq", "user_id", "item_id", "epoch_s")
        .distinct()
    )
    steps = with_previous(
        views, ["user_id"], ["epoch_s", "seq"], floor_div("epoch_s", 86400), ["item_id", "epoch_s"], out="before"
    ).where((F.col("before.item_id") != F.col("item_id")) & (F.col("epoch_s") - F.col("before.epoch_s") < idle))
    pairs = steps.groupBy(F.col("before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(
        F.count_distinct("user_id").alias("users")
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("users"), "next_item_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= length).select("item_id", "rank", "next_item_id", "users")
