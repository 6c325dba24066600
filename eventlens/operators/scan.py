"""Ordered scans per key that do not put a whole key into one task.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so one hot account or one feed-wide scan would run on a single core
at any cluster size.  These helpers split each key into chunks of the order
column (``chunk`` must not decrease along the order), run the window inside
each (key, chunk), and patch the chunk boundaries with a carry computed from
one summary row per (key, chunk).  The summaries are tiny (chunks per key, not
rows per key), and the carry is joined back on the same (key, chunk)
partitioning the window already produced, so the large side is not shuffled
again.  Keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _order_struct(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def with_previous(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    chunk: Column,
    cols: list[str],
    out: str = "prev",
) -> DataFrame:
    """Add struct column ``out`` holding ``cols`` of the previous row of the key.

    "Previous" follows ``order_cols`` (which must be unique within a key); the
    first row of a key gets a null struct.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    chunked = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
    local = chunked.withColumn("_local_prev", F.lag(payload).over(w))

    last = chunked.groupBy(*keys, _CHUNK).agg(
        F.max_by(payload, _order_struct(order_cols)).alias("_last")
    )
    carry = last.select(
        *keys,
        _CHUNK,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(_CHUNK)).alias("_carry"),
    )
    return (
        local.join(carry, [*keys, _CHUNK], "left")
        .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_carry")))
        .drop("_local_prev", "_carry", _CHUNK)
    )


_FUNCS = {"sum": F.sum, "max": F.max, "min": F.min}


def with_running(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    chunk: Column,
    values: dict[str, tuple[str, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Running aggregates along ``order_col`` per key.

    ``values`` maps an output name to ``(function, expression)`` with function
    ``sum``, ``max`` or ``min``.  ``inclusive`` covers rows whose order value is at
    most the current one (ties included); otherwise only strictly earlier rows
    (order values must then be unique within a key).  With no earlier row a
    ``sum`` is 0 and ``max``/``min`` are null.
    """
    chunked = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order_col)
    frame = (
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if inclusive
        else w.rowsBetween(Window.unboundedPreceding, -1)
    )
    local = chunked
    for name, (fn, expr) in values.items():
        local = local.withColumn(f"_local_{name}", _FUNCS[fn](expr).over(frame))

    totals = chunked.groupBy(*keys, _CHUNK).agg(
        *[_FUNCS[fn](expr).alias(f"_tot_{name}") for name, (fn, expr) in values.items()]
    )
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        _CHUNK,
        *[
            _FUNCS[fn](f"_tot_{name}").over(before).alias(f"_carry_{name}")
            for name, (fn, _) in values.items()
        ],
    )
    joined = local.join(carry, [*keys, _CHUNK], "left")
    for name, (fn, _) in values.items():
        loc, car = F.col(f"_local_{name}"), F.col(f"_carry_{name}")
        if fn == "sum":
            val = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif fn == "max":
            val = F.greatest(loc, car)
        else:
            val = F.least(loc, car)
        joined = joined.withColumn(name, val).drop(f"_local_{name}", f"_carry_{name}")
    return joined.drop(_CHUNK)
