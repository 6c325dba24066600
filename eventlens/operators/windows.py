"""Event-time window counts over epoch-integer times.

Windows are half-open ``[end - size, end)`` with ends at multiples of
``slide``, aligned to the epoch, and only windows holding a row are reported.

Spark's ``window(ts, size, slide)`` expands every row into ``size / slide``
copies before aggregating: a dozen for the item jobs, 360 or 720 for the
marketing and ad jobs.  Here rows are first
pre-aggregated into panes (the largest interval that every window boundary
respects, ``gcd(size, slide)``), which shrinks a hot key to at most one row per
pane, and then one of two plans runs:

* **explode** (one or two windows per pane): each pane's partial sums are
  copied to the windows that contain it and summed again.  A task holds a hash
  entry for nearly every copy, since the panes of a key are spread over tasks.
* **deltas** (more windows per pane): each pane adds its sums at the first
  window end that covers it and removes them after the last.  A running sum
  over those events, per key and per time bucket, is the window value, and it
  only changes at event points, so each constant run is expanded straight into
  output rows.  Work is proportional to panes plus output, not rows times
  windows.  Buckets are at least ``size + slide`` long, so a pane touches at
  most two, and each bucket starts from zero, so a bucket is a self-contained
  partition of bounded size however skewed the key.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Use the explode plan while a pane has no more copies than the two events it
# has in the delta plan (``size // slide + 1`` is 3 for two windows).
EXPLODE_MAX_WINDOWS = 3
# Longest default time bucket of the delta plan, in slides (bounded partition size).
DEFAULT_BUCKET_SLIDES = 4096


def _ceil_to(c: Column, step: int) -> Column:
    return c + F.pmod(-c, F.lit(step))


def _floor_to(c: Column, step: int) -> Column:
    return c - F.pmod(c, F.lit(step))


def window_sums(
    df: DataFrame,
    time_col: str,
    size: int,
    slide: int,
    keys: tuple[str, ...] | list[str] = (),
    sums: dict[str, Column] | None = None,
    count_col: str = "cnt",
    bucket_slides: int | None = None,
    method: str = "auto",
) -> DataFrame:
    """Row count and optional extra sums per (window_end, *keys).

    ``df[time_col]`` is an integer time (any unit); ``size`` and ``slide`` are in
    the same unit.  Rows with a null time are ignored.  Returns ``window_end``,
    the keys, ``count_col`` and one column per entry of ``sums``.
    """
    if size <= 0 or slide <= 0:
        raise ValueError("size and slide must be positive")
    keys = list(keys)
    sums = dict(sums or {})
    measures = [count_col, *sums]
    g = gcd(size, slide)
    t = F.col(time_col)
    base = df.where(t.isNotNull())

    if size == slide:
        # Tumbling: one aggregation, the window end is the pane end.
        end = (_floor_to(t, size) + F.lit(size)).alias("window_end")
        aggs = [F.count(F.lit(1)).alias(count_col)] + [
            F.sum(e).alias(n) for n, e in sums.items()
        ]
        return base.groupBy(end, *keys).agg(*aggs)

    panes = base.groupBy(_floor_to(t, g).alias("_pane"), *keys).agg(
        F.count(F.lit(1)).alias(count_col), *[F.sum(e).alias(n) for n, e in sums.items()]
    )
    p = F.col("_pane")
    first_end = _ceil_to(p + F.lit(g), slide)
    stop_end = _floor_to(p + F.lit(size), slide) + F.lit(slide)
    panes = panes.select(
        *keys, *measures, first_end.alias("_first"), stop_end.alias("_stop")
    )
    if size < slide:
        # Only windows with gaps between them can miss a pane.  The filter is
        # left out otherwise: it reads grouping keys alone, so it would be
        # pushed below the aggregation and re-derive the time of every row.
        panes = panes.where(F.col("_first") < F.col("_stop"))

    windows_per_pane = size // slide + 1
    if method == "auto":
        method = "explode" if windows_per_pane <= EXPLODE_MAX_WINDOWS else "deltas"

    if method == "explode":
        ends = F.explode(
            F.sequence(F.col("_first"), F.col("_stop") - F.lit(slide), F.lit(slide))
        ).alias("window_end")
        exploded = panes.select(ends, *keys, *measures)
        return exploded.groupBy("window_end", *keys).agg(
            *[F.sum(m).alias(m) for m in measures]
        )
    if method != "deltas":
        raise ValueError(f"unknown method {method!r}")

    # Shorter buckets for short windows deal a hot key out to more tasks; still,
    # few panes touch two of them.
    bucket_slides = bucket_slides or min(DEFAULT_BUCKET_SLIDES, 64 * windows_per_pane)
    slides = max(bucket_slides, -(-(size + slide) // slide))
    span = slides * slide
    pieces = panes.select(
        *keys,
        *measures,
        "_first",
        "_stop",
        F.explode(
            F.sequence(_floor_to(F.col("_first"), span), _floor_to(F.col("_stop") - F.lit(slide), span), F.lit(span))
        ).alias("_b"),
    )
    # The stage after this shuffle expands each run into up to `slides` output
    # rows, so its work is far larger than its shuffled input.  A fixed
    # partition count keeps adaptive execution from merging it into a few
    # tasks sized by the small input; the window reuses this partitioning.
    # Panes are split into their two events only after it.
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartition(parts, *keys, "_b")

    bstart = F.col("_b")
    bend = bstart + F.lit(span)
    start = F.greatest(F.col("_first"), bstart)
    stop = F.least(F.col("_stop"), bend)
    plus = F.struct(start.alias("at"), *[F.col(m).alias(m) for m in measures])
    minus = F.struct(stop.alias("at"), *[(-F.col(m)).alias(m) for m in measures])
    events = pieces.select(
        *keys,
        "_b",
        F.explode(
            F.filter(F.array(plus, minus), lambda ev: ev["at"] < bend)
        ).alias("_ev"),
    ).select(*keys, "_b", "_ev.*")

    order = Window.partitionBy(*keys, "_b").orderBy("at")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = events.select(
        *keys,
        "_b",
        "at",
        F.lead("at").over(order).alias("_next"),
        *[F.sum(m).over(upto).alias(m) for m in measures],
    )
    # Of rows tied on `at`, keep the last one (its lead is the next distinct point).
    runs = runs.where(
        (F.col(count_col) > 0) & (F.col("_next").isNull() | (F.col("_next") > F.col("at")))
    )
    seg_end = F.coalesce(F.col("_next"), bend) - F.lit(slide)
    return runs.select(
        F.explode(F.sequence(F.col("at"), seg_end, F.lit(slide))).alias("window_end"),
        *keys,
        *measures,
    )


def window_counts(
    df: DataFrame,
    time_col: str,
    size: int,
    slide: int,
    keys: tuple[str, ...] | list[str] = (),
    count_col: str = "cnt",
    **kwargs,
) -> DataFrame:
    """Row count per (window_end, *keys); see :func:`window_sums`."""
    return window_sums(df, time_col, size, slide, keys, None, count_col, **kwargs)


def tumbling_end(time_col: str | Column, size: int) -> Column:
    """End of the tumbling window of ``size`` holding the time."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return _floor_to(t, size) + F.lit(size)
