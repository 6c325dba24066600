"""Click-fraud cap on ad clicks.

Clicks are counted per (user, ad, day) in arrival (``seq``) order.  The first
``max_count`` pass; the next one raises a warning and later ones are dropped.
Earlier clicks are never retracted and a user's other ads are unaffected.

The rank is ``row_number() <= limit`` over (user, ad, day), which Spark plans
as a partial group limit before the shuffle: each map task forwards at most
``limit`` rows of a (user, ad, day), so even a bot that clicks one ad millions
of times ships only a bounded number of rows to the task that finishes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import SECONDS_PER_DAY, floor_div

MAX_CLICKS = 100
WARNING = "Click over maxCount{n}times today"
RESETS = ("event_day", "wall_clock", None)


def cap_day(reset: str | None, time_col: str = "epoch_s") -> Column:
    """Counter period of a click.

    ``event_day``: UTC day of the click's own time, so replays repeat.
    ``wall_clock``: UTC day when the job runs (one period per run in batch).
    ``None``: never reset.
    """
    if reset == "event_day":
        return floor_div(time_col, SECONDS_PER_DAY)
    if reset == "wall_clock":
        return floor_div(F.unix_seconds(F.current_timestamp()), SECONDS_PER_DAY)
    if reset is None:
        return F.lit(0).cast("bigint")
    raise ValueError(f"reset must be one of {RESETS}")


def _ranked(clicks: DataFrame, limit: int, reset: str | None) -> DataFrame:
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy("seq")
    return (
        clicks.withColumn("day", cap_day(reset))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= limit)
    )


def cap_ad_clicks(
    clicks: DataFrame, max_count: int = MAX_CLICKS, reset: str | None = "event_day"
) -> DataFrame:
    """Clicks that pass the cap, with their input columns unchanged."""
    cols = clicks.columns
    return _ranked(clicks, max_count, reset).select(*cols)


def ad_blacklist_warnings(
    clicks: DataFrame, max_count: int = MAX_CLICKS, reset: str | None = "event_day"
) -> DataFrame:
    """One warning per (user, ad, day), at the first click over the cap."""
    first_over = _ranked(clicks, max_count + 1, reset).where(F.col("_n") == max_count + 1)
    return first_over.select(
        "user_id", "ad_id", "day", "seq", "epoch_s",
        F.lit(WARNING.format(n=max_count)).alias("msg"),
    )


def over_cap_groups(
    clicks: DataFrame, max_count: int = MAX_CLICKS, reset: str | None = "event_day"
) -> DataFrame:
    """(user, ad, day) groups with more than ``max_count`` clicks and their size."""
    return (
        clicks.groupBy("user_id", "ad_id", cap_day(reset).alias("day"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .where(F.col("clicks") > max_count)
    )
